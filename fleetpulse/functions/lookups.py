"""Lookup data the rules depend on: wait categories, ignore lists, counter watchlists.

Every lookup is plain Python data plus a builder that turns it into a small DataFrame. Callers may
pass their own DataFrame of the same shape instead; nothing in the operators reads these constants
directly except through the builders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# ---------------------------------------------------------------------------------------------
# Wait categories.
#
# Most wait types are listed by their whole name. Lock and latch waits are made of a lock or latch
# mode and are listed by that rule. Two large families, preemptive calls and availability groups, go
# by their prefix, after the listed names (HADR_THROTTLE_LOG_RATE_GOVERNOR is a log-rate wait, not
# replication). A type that matches nothing is 'Other'.
# ---------------------------------------------------------------------------------------------

# Wait types named one by one, by category.
EXACT_WAIT_CATEGORIES = {
    "CPU": ["SOS_SCHEDULER_YIELD"],
    "Worker Thread": ["THREADPOOL"],
    "Compilation": ["RESOURCE_SEMAPHORE_QUERY_COMPILE"],
    "Parallelism": ["CXPACKET", "CXCONSUMER", "EXCHANGE"],
    "Memory": [
        "CMEMPARTITIONED", "CMEMTHREAD", "EE_PMOLOCK", "MEMORY_ALLOCATION_EXT",
        "MEMORY_GRANT_UPDATE", "RESERVED_MEMORY_ALLOCATION_EXT", "RESOURCE_SEMAPHORE",
    ],
    "Other Disk IO": [
        "ASYNC_IO_COMPLETION", "BACKUPIO", "IO_COMPLETION", "IO_QUEUE_LIMIT", "IO_RETRY",
        "WRITE_COMPLETION",
    ],
    "Network IO": ["ASYNC_NETWORK_IO", "EXTERNAL_SCRIPT_NETWORK_IOF", "NET_WAITFOR_PACKET"],
    "Tran Log IO": [
        "CHKPT", "LOGBUFFER", "LOGMGR", "LOGMGR_FLUSH", "LOGMGR_PMM_LOG", "LOGMGR_RESERVE_APPEND",
        "WRITELOG",
    ],
    "User Wait": ["BROKER_RECEIVE_WAITFOR", "WAIT_FOR_RESULTS", "WAITFOR"],
    "Idle": [
        "CHECKPOINT_QUEUE", "FT_IFTS_SCHEDULER_IDLE_WAIT", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
        "ONDEMAND_TASK_QUEUE", "REQUEST_FOR_DEADLOCK_SEARCH", "SQLTRACE_BUFFER_FLUSH",
        "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES", "XE_DISPATCHER_WAIT",
        "XE_TIMER_EVENT",
        "SLEEP_BPOOL_FLUSH", "SLEEP_BUFFERPOOL_HELPLW", "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
        "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED",
        "SLEEP_MEMORYPOOL_ALLOCATEPAGES", "SLEEP_MSDBSTARTUP", "SLEEP_RETRY_VIRTUALALLOC",
        "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SLEEP_TEMPDBSTARTUP", "SLEEP_WORKSPACE_ALLOCATEPAGE",
    ],
    "Other": [
        "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE", "QDS_ASYNC_QUEUE",
        "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
        "QDS_SHUTDOWN_QUEUE", "REDO_THREAD_PENDING_WORK", "SP_SERVER_DIAGNOSTICS_SLEEP",
        "UCS_SESSION_REGISTRATION", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "XE_LIVE_TARGET_TVF",
    ],
    "Log Rate Governor": [
        "HADR_THROTTLE_LOG_RATE_GOVERNOR", "INSTANCE_LOG_RATE_GOVERNOR", "POOL_LOG_RATE_GOVERNOR",
    ],
    "Replication": [
        "DIRTY_PAGE_TABLE_LOCK", "DPT_ENTRY_LOCK", "FCB_REPLICA_READ", "FCB_REPLICA_WRITE",
        "REPLICA_WRITES",
        "PARALLEL_REDO_DRAIN_WORKER", "PARALLEL_REDO_FLOW_CONTROL", "PARALLEL_REDO_LOG_CACHE",
        "PARALLEL_REDO_TRAN_LIST", "PARALLEL_REDO_TRAN_TURN", "PARALLEL_REDO_WORKER_SYNC",
        "PARALLEL_REDO_WORKER_WAIT_WORK",
        "PWAIT_HADR_ACTION_COMPLETED", "PWAIT_HADR_CHANGE_NOTIFIER_TERMINATION_SYNC",
        "PWAIT_HADR_CLUSTER_INTEGRATION", "PWAIT_HADR_FAILOVER_COMPLETED", "PWAIT_HADR_JOIN",
        "PWAIT_HADR_OFFLINE_COMPLETED", "PWAIT_HADR_ONLINE_COMPLETED",
        "PWAIT_HADR_POST_ONLINE_COMPLETED", "PWAIT_HADR_SERVER_READY_CONNECTIONS",
        "PWAIT_HADR_WORKITEM_COMPLETED", "PWAIT_HADRSIM",
        "REPL_CACHE_ACCESS", "REPL_HISTORYCACHE_ACCESS", "REPL_SCHEMA_ACCESS", "REPL_TRANFSINFO_ACCESS",
        "REPL_TRANHASHTABLE_ACCESS", "REPL_TRANTEXTINFO_ACCESS",
    ],
    "Transaction": [
        "DTC", "DTCPNTSYNC", "MSQL_XACT_MGR_MUTEX", "MSQL_XACT_MUTEX", "TRANSACTION_MUTEX",
        "XACT_OWN_TRANSACTION", "XACT_RECLAIM_SESSION", "XACTLOCKINFO", "XACTWORKSPACE_MUTEX",
        "DTC_ABORT_REQUEST", "DTC_RESOLVE", "DTC_STATE", "DTC_TMDOWN_REQUEST", "DTC_WAITFOR_OUTCOME",
        "DTCNEW_ENLIST", "DTCNEW_PREPARE", "DTCNEW_RECOVERY", "DTCNEW_TM", "DTCNEW_TRANSACTION_ENLISTMENT",
    ],
    "Full Text Search": [
        "FULLTEXT GATHERER", "MSSEARCH", "PWAIT_RESOURCE_SEMAPHORE_FT_PARALLEL_QUERY_SYNC",
        "FT_COMPROWSET_RWLOCK", "FT_IFTS_RWLOCK", "FT_IFTSHC_MUTEX", "FT_IFTSISM_MUTEX", "FT_MASTER_MERGE",
        "FT_MASTER_MERGE_COORDINATOR", "FT_METADATA_MUTEX", "FT_PROPERTYLIST_CACHE", "FT_RESTART_CRAWL",
    ],
    "Tracing": [
        "QUERY_TRACEOUT", "SQLTRACE_FILE_BUFFER", "SQLTRACE_FILE_READ_IO_COMPLETION",
        "SQLTRACE_FILE_WRITE_IO_COMPLETION", "SQLTRACE_PENDING_BUFFER_WRITERS", "SQLTRACE_SHUTDOWN",
        "TRACE_EVTNOTIF", "TRACEWRITE",
    ],
    "Service Broker": [
        "BROKER_CONNECTION_RECEIVE_TASK", "BROKER_DISPATCHER", "BROKER_ENDPOINT_STATE_MUTEX",
        "BROKER_EVENTHANDLER", "BROKER_FORWARDER", "BROKER_INIT", "BROKER_MASTERSTART",
        "BROKER_REGISTERALLENDPOINTS", "BROKER_SERVICE", "BROKER_SHUTDOWN", "BROKER_START",
        "BROKER_TASK_SHUTDOWN", "BROKER_TASK_STOP", "BROKER_TASK_SUBMIT", "BROKER_TO_FLUSH",
        "BROKER_TRANSMISSION_OBJECT", "BROKER_TRANSMISSION_TABLE", "BROKER_TRANSMISSION_WORK",
        "BROKER_TRANSMITTER",
    ],
    "SQL CLR": [
        "CLR_AUTO_EVENT", "CLR_CRST", "CLR_JOIN", "CLR_MANUAL_EVENT", "CLR_MEMORY_SPY", "CLR_MONITOR",
        "CLR_RWLOCK_READER", "CLR_RWLOCK_WRITER", "CLR_SEMAPHORE", "CLR_TASK_START",
        "CLRHOST_STATE_ACCESS", "SQLCLR_APPDOMAIN", "SQLCLR_ASSEMBLY", "SQLCLR_DEADLOCK_DETECTION",
        "SQLCLR_QUANTUM_PUNISHMENT",
    ],
    "Mirroring": [
        "DBMIRROR_DBM_EVENT", "DBMIRROR_DBM_MUTEX", "DBMIRROR_EVENTS_QUEUE", "DBMIRROR_SEND",
        "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD",
    ],
}

# Lock waits are LCK_M_ and a lock mode, with or without what a low-priority lock request does.
LOCK_MODES = [
    "BU", "IS", "IU", "IX", "RIn_NL", "RIn_S", "RIn_U", "RIn_X", "RS_S", "RS_U", "RX_S", "RX_U", "RX_X", "S",
    "SCH_M", "SCH_S", "SIU", "SIX", "U", "UIX", "X",
]
LOCK_VARIANTS = ["", "_ABORT_BLOCKERS", "_LOW_PRIORITY"]

# Latch waits are a kind of latch and a latch mode.
LATCH_KINDS = {
    "PAGEIOLATCH_": "Buffer IO", "PAGELATCH_": "Buffer Latch", "LATCH_": "Latch", "TRAN_MARKLATCH_": "Transaction",
}
LATCH_MODES = ["DT", "EX", "KP", "NL", "SH", "UP"]

# Families of many dozens of types, by prefix, tried after the exact names.
PREFIX_WAIT_CATEGORIES = [("PREEMPTIVE_", "Preemptive"), ("HADR_", "Replication")]

# Wait types that are background noise: they accumulate while nothing is wrong.
IGNORABLE_WAITS = [
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "DBMIRROR_DBM_EVENT", "DBMIRROR_DBM_MUTEX",
    "DBMIRROR_EVENTS_QUEUE", "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD", "DIRTY_PAGE_POLL",
    "DISPATCHER_QUEUE_SEMAPHORE", "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSISM_MUTEX",
    "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT",
    "HADR_NOTIFICATION_DEQUEUE", "HADR_TIMER_TASK", "HADR_WORK_QUEUE", "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE", "PARALLEL_REDO_DRAIN_WORKER", "PARALLEL_REDO_LOG_CACHE",
    "PARALLEL_REDO_TRAN_LIST", "PARALLEL_REDO_TRAN_TURN", "PARALLEL_REDO_WORKER_SYNC",
    "PARALLEL_REDO_WORKER_WAIT_WORK", "PREEMPTIVE_HADR_LEASE_MECHANISM",
    "PREEMPTIVE_SP_SERVER_DIAGNOSTICS", "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_SHUTDOWN_QUEUE", "REDO_THREAD_PENDING_WORK", "REQUEST_FOR_DEADLOCK_SEARCH",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "UCS_SESSION_REGISTRATION", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAITFOR", "XE_DISPATCHER_WAIT", "XE_LIVE_TARGET_TVF", "XE_TIMER_EVENT",
]


def wait_category_rules() -> list[tuple[str, str, str]]:
    """The ordered rules as (kind, pattern, category); kind is 'exact' or 'prefix'."""
    rules: list[tuple[str, str, str]] = []
    for category, names in EXACT_WAIT_CATEGORIES.items():
        rules.extend(("exact", name, category) for name in names)
    rules.extend(("exact", f"LCK_M_{mode}{variant}", "Lock") for mode in LOCK_MODES for variant in LOCK_VARIANTS)
    rules.extend(("exact", kind + mode, category) for kind, category in LATCH_KINDS.items() for mode in LATCH_MODES)
    rules.extend(("prefix", prefix, category) for prefix, category in PREFIX_WAIT_CATEGORIES)
    return rules


def category_of(wait_type: str) -> str:
    """Plain-Python form of the category rules, used to test the Spark expression."""
    for kind, pattern, category in wait_category_rules():
        if (kind == "exact" and wait_type == pattern) or (kind == "prefix" and wait_type.startswith(pattern)):
            return category
    return "Other"


CATEGORY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("pattern", T.StringType(), False),
    T.StructField("wait_category", T.StringType(), False),
    T.StructField("rule_order", T.IntegerType(), False),
])


def wait_category_rules_df(spark: SparkSession) -> DataFrame:
    """The category rules as a small DataFrame (a few hundred rows, independent of data size)."""
    rows = [(k, p, c, i) for i, (k, p, c) in enumerate(wait_category_rules())]
    return spark.createDataFrame(rows, CATEGORY_SCHEMA)


def ignorable_waits_df(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    return spark.createDataFrame([(n,) for n in (names or IGNORABLE_WAITS)], "wait_type string")


# ---------------------------------------------------------------------------------------------
# Ignore lists of the individual reports. They differ on purpose; keep them apart.
# ---------------------------------------------------------------------------------------------

# Ignored by the lifetime top-waits ranking (28 types).
TOP_WAITS_IGNORED = [
    "REQUEST_FOR_DEADLOCK_SEARCH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "LAZYWRITER_SLEEP", "XE_TIMER_EVENT", "XE_DISPATCHER_WAIT", "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "LOGMGR_QUEUE", "CHECKPOINT_QUEUE", "BROKER_TO_FLUSH", "BROKER_TASK_STOP", "BROKER_EVENTHANDLER",
    "SLEEP_TASK", "WAITFOR", "DBMIRROR_DBM_MUTEX", "DBMIRROR_EVENTS_QUEUE", "DBMIRRORING_CMD",
    "DISPATCHER_QUEUE_SEMAPHORE", "BROKER_RECEIVE_WAITFOR", "CLR_AUTO_EVENT", "DIRTY_PAGE_POLL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "ONDEMAND_TASK_QUEUE", "FT_IFTSHC_MUTEX", "CLR_MANUAL_EVENT",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
]

# Ignored by the 95% wait pareto and its history (25 types).
PARETO_IGNORED = [
    "CLR_SEMAPHORE", "LAZYWRITER_SLEEP", "RESOURCE_QUEUE", "SQLTRACE_BUFFER_FLUSH", "SLEEP_TASK",
    "SLEEP_SYSTEMTASK", "WAITFOR", "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "CHECKPOINT_QUEUE",
    "REQUEST_FOR_DEADLOCK_SEARCH", "XE_TIMER_EVENT", "XE_DISPATCHER_JOIN", "LOGMGR_QUEUE",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "BROKER_TASK_STOP", "CLR_MANUAL_EVENT", "CLR_AUTO_EVENT",
    "DISPATCHER_QUEUE_SEMAPHORE", "TRACEWRITE", "XE_DISPATCHER_WAIT", "BROKER_TO_FLUSH",
    "BROKER_EVENTHANDLER", "FT_IFTSHC_MUTEX", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "DIRTY_PAGE_POLL",
]

# Ignored by the audit's significant-waits list (51 types).
AUDIT_IGNORED = [
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT", "CLR_SEMAPHORE",
    "DBMIRROR_DBM_EVENT", "DBMIRROR_DBM_MUTEX", "DBMIRROR_EVENTS_QUEUE", "DBMIRROR_WORKER_QUEUE",
    "DBMIRRORING_CMD", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE", "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "FT_IFTSHC_MUTEX", "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE", "HADR_TIMER_TASK", "HADR_WORK_QUEUE",
    "LAZYWRITER_SLEEP", "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE", "PARALLEL_REDO_DRAIN_WORKER",
    "PARALLEL_REDO_LOG_CACHE", "PARALLEL_REDO_TRAN_LIST", "PARALLEL_REDO_WORKER_SYNC",
    "PARALLEL_REDO_WORKER_WAIT_WORK", "PREEMPTIVE_HADR_LEASE_MECHANISM",
    "PREEMPTIVE_SP_SERVER_DIAGNOSTICS", "QDS_ASYNC_QUEUE", "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "QDS_SHUTDOWN_QUEUE", "REDO_THREAD_PENDING_WORK",
    "REQUEST_FOR_DEADLOCK_SEARCH", "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "UCS_SESSION_REGISTRATION",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "WAITFOR", "XE_DISPATCHER_WAIT", "XE_LIVE_TARGET_TVF",
    "XE_TIMER_EVENT",
]

# Background waits that run the whole time the service is up; the largest one tells how long wait
# statistics have been accumulating when they were cleared after start-up (8 types).
ALWAYS_RUNNING_WAITS = [
    "SP_SERVER_DIAGNOSTICS_SLEEP", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "REQUEST_FOR_DEADLOCK_SEARCH",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "LAZYWRITER_SLEEP", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "DIRTY_PAGE_POLL", "LOGMGR_QUEUE",
]

# Poison waits: any noticeable amount means the server is starved of a resource (13 types).
POISON_WAITS = [
    "IO_QUEUE_LIMIT", "IO_RETRY", "LOG_RATE_GOVERNOR", "PREEMPTIVE_DEBUG", "RESMGR_THROTTLED",
    "RESOURCE_SEMAPHORE", "RESOURCE_SEMAPHORE_QUERY_COMPILE", "SE_REPL_CATCHUP_THROTTLE",
    "SE_REPL_COMMIT_ACK", "SE_REPL_COMMIT_TURN", "SE_REPL_ROLLBACK_ACK",
    "SE_REPL_SLOW_SECONDARY_THROTTLE", "THREADPOOL",
]

# Range-lock waits, judged by their sum (9 types).
RANGE_LOCK_WAITS = [
    "LCK_M_RS_S", "LCK_M_RS_U", "LCK_M_RIn_NL", "LCK_M_RIn_S", "LCK_M_RIn_U", "LCK_M_RIn_X",
    "LCK_M_RX_S", "LCK_M_RX_U", "LCK_M_RX_X",
]

# Which query metric to inspect when a poison wait dominates (exact wait type -> metric).
POISON_WAIT_METRIC = {
    "RESOURCE_SEMAPHORE": "memory grant",
    "RESOURCE_SEMAPHORE_QUERY_COMPILE": "memory grant",
    "THREADPOOL": "executions",
    "LOG_RATE_GOVERNOR": "writes",
    "SE_REPL_CATCHUP_THROTTLE": "writes",
    "SE_REPL_COMMIT_ACK": "writes",
    "SE_REPL_ROLLBACK_ACK": "writes",
    "SE_REPL_SLOW_SECONDARY_THROTTLE": "writes",
}

# Which query metric to inspect when an ordinary wait dominates: (kind, pattern, metric), first match.
TOP_WAIT_METRIC = [
    ("exact", "ASYNC_NETWORK_IO", "duration"),
    ("exact", "CXPACKET", "reads"),
    ("exact", "LATCH_EX", "reads"),
    ("prefix", "LCK", "duration"),
    ("prefix", "PAGEIOLATCH", "reads"),
    ("exact", "SOS_SCHEDULER_YIELD", "cpu"),
    ("exact", "WRITELOG", "writes"),
]

# ---------------------------------------------------------------------------------------------
# Performance counters worth sampling: (object without its instance prefix, counter, instance).
# A None instance matches every instance.
# ---------------------------------------------------------------------------------------------
_AM, _BM, _DB, _ES, _GS = "Access Methods", "Buffer Manager", "Databases", "Exec Statistics", "General Statistics"
_LK, _MM, _SS, _WG, _LT = "Locks", "Memory Manager", "SQL Statistics", "Workload Group Stats", "Latches"

WATCHED_COUNTERS = [
    (_AM, "Forwarded Records/sec", None), (_AM, "Page compression attempts/sec", None),
    (_AM, "Page Splits/sec", None), (_AM, "Skipped Ghosted Records/sec", None),
    (_AM, "Table Lock Escalations/sec", None), (_AM, "Worktables Created/sec", None),
    (_BM, "Page life expectancy", None), (_BM, "Page reads/sec", None), (_BM, "Page writes/sec", None),
    (_BM, "Readahead pages/sec", None), (_BM, "Target pages", None), (_BM, "Total pages", None),
    (_DB, "", None), (_BM, "Active Transactions", "_Total"), (_DB, "Log Growths", "_Total"),
    (_DB, "Log Shrinks", "_Total"), (_DB, "Transactions/sec", None), (_DB, "Write Transactions/sec", None),
    (_DB, "XTP Memory Used (KB)", None), (_ES, "Distributed Query", "Execs in progress"),
    (_ES, "DTC calls", "Execs in progress"), (_ES, "Extended Procedures", "Execs in progress"),
    (_ES, "OLEDB calls", "Execs in progress"), (_GS, "Active Temp Tables", None), (_GS, "Logins/sec", None),
    (_GS, "Logouts/sec", None), (_GS, "Mars Deadlocks", None), (_GS, "Processes blocked", None),
    (_LK, "Number of Deadlocks/sec", None), (_MM, "Memory Grants Pending", None),
    ("SQL Errors", "Errors/sec", "_Total"), (_SS, "Batch Requests/sec", None),
    (_SS, "Forced Parameterizations/sec", None), (_SS, "Guided plan executions/sec", None),
    (_SS, "SQL Attention rate", None), (_SS, "SQL Compilations/sec", None),
    (_SS, "SQL Re-Compilations/sec", None), (_WG, "Query optimizations/sec", None),
    (_WG, "Suboptimal plans/sec", None), (_AM, "Worktables From Cache Base", None),
    (_AM, "Worktables From Cache Ratio", None), (_BM, "Database pages", None), (_BM, "Free pages", None),
    (_BM, "Stolen pages", None), (_MM, "Granted Workspace Memory (KB)", None),
    (_MM, "Maximum Workspace Memory (KB)", None), (_MM, "Target Server Memory (KB)", None),
    (_MM, "Total Server Memory (KB)", None), (_BM, "Buffer cache hit ratio", None),
    (_BM, "Buffer cache hit ratio base", None), (_BM, "Checkpoint pages/sec", None),
    (_BM, "Free list stalls/sec", None), (_BM, "Lazy writes/sec", None), (_SS, "Auto-Param Attempts/sec", None),
    (_SS, "Failed Auto-Params/sec", None), (_SS, "Safe Auto-Params/sec", None),
    (_SS, "Unsafe Auto-Params/sec", None), (_AM, "Workfiles Created/sec", None),
    (_GS, "User Connections", None), (_LT, "Average Latch Wait Time (ms)", None),
    (_LT, "Average Latch Wait Time Base", None), (_LT, "Latch Waits/sec", None),
    (_LT, "Total Latch Wait Time (ms)", None), (_LK, "Average Wait Time (ms)", None),
    (_LK, "Average Wait Time Base", None), (_LK, "Lock Requests/sec", None), (_LK, "Lock Timeouts/sec", None),
    (_LK, "Lock Wait Time (ms)", None), (_LK, "Lock Waits/sec", None),
    ("Transactions", "Longest Transaction Running Time", None), (_AM, "Full Scans/sec", None),
    (_AM, "Index Searches/sec", None), (_BM, "Page lookups/sec", None),
    ("Cursor Manager by Type", "Active cursors", None),
]
# In-memory OLTP counters exist per product generation under their own object names.
_XTP_COUNTERS = [
    ("XTP Cursors", "Expired rows removed/sec"), ("XTP Cursors", "Expired rows touched/sec"),
    ("XTP Garbage Collection", "Rows processed/sec"), ("XTP IO Governor", "Io Issued/sec"),
    ("XTP Phantom Processor", "Phantom expired rows touched/sec"),
    ("XTP Phantom Processor", "Phantom rows touched/sec"), ("XTP Transaction Log", "Log bytes written/sec"),
    ("XTP Transaction Log", "Log records written/sec"), ("XTP Transactions", "Transactions aborted by user/sec"),
    ("XTP Transactions", "Transactions aborted/sec"), ("XTP Transactions", "Transactions created/sec"),
]
for _release in ("2014", "2016"):
    WATCHED_COUNTERS.extend((f"SQL Server {_release} {obj}", counter, None) for obj, counter in _XTP_COUNTERS)


def watchlist_df(spark: SparkSession, entries=None) -> DataFrame:
    return spark.createDataFrame(
        list(entries or WATCHED_COUNTERS), "object_name string, counter_name string, instance_name string")


# ---------------------------------------------------------------------------------------------
# Administrative commands in the event trace.
# ---------------------------------------------------------------------------------------------

# Routine commands that are not worth reporting: LIKE patterns on the upper-cased command (26).
BENIGN_ADMIN_COMMANDS = [
    "%DBCC%ADDINSTANCE%", "%DBCC%AUTOPILOT%", "%DBCC%CHECKALLOC%", "%DBCC%CHECKCATALOG%",
    "%DBCC%CHECKCONSTRAINTS%", "%DBCC%CHECKDB%", "%DBCC%CHECKFILEGROUP%", "%DBCC%CHECKIDENT%",
    "%DBCC%CHECKPRIMARYFILE%", "%DBCC%CHECKTABLE%", "%DBCC%CLEANTABLE%", "%DBCC%DBINFO%",
    "%DBCC%ERRORLOG%", "%DBCC%INCREMENTINSTANCE%", "%DBCC%INPUTBUFFER%", "%DBCC%LOGINFO%",
    "%DBCC%OPENTRAN%", "%DBCC%SETINSTANCE%", "%DBCC%SHOWFILESTATS%", "%DBCC%SHOW_STATISTICS%",
    "%DBCC%SQLPERF%NETSTATS%", "%DBCC%SQLPERF%LOGSPACE%", "%DBCC%TRACEON%", "%DBCC%TRACEOFF%",
    "%DBCC%TRACESTATUS%", "%DBCC%USEROPTIONS%",
]

# Monitoring tools whose own commands are not reported: LIKE patterns on the application name (6).
MONITOR_APPLICATIONS = [
    "Critical Care(R) Collector", "%Red Gate Software Ltd SQL Prompt%", "%Spotlight Diagnostic Server%",
    "%SQL Diagnostic Manager%", "%Sentry%", "%LiteSpeed%",
]
