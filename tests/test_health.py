"""The whole audit gives the same findings whether the latest captures are shared across rule
families or each family reads the tables itself."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import sf_dir

from fleetpulse.plans import health as H
from fleetpulse.sources.telemetry import Telemetry


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_shared_latest_captures_change_nothing(spark, data_root, sf):
    t = Telemetry(spark, sf_dir(data_root, sf))
    core = [Counter(map(tuple, H.core_audit_findings(t, share_latest=share).collect())) for share in (False, True)]
    assert core[0] == core[1] and len(core[0]) > 0
    alone = Counter(map(tuple, H.audit_findings(t, True, True, share_latest=False).collect()))
    shared = Counter(map(tuple, H.audit_findings(t, True, True, share_latest=True).collect()))
    assert sum(alone.values()) > 0
    assert shared == alone
