"""Scheduler audits: job states, queue load, dependencies, ownership and run steps.

Input is the scheduler's event feed (``job_events``): state changes as
delivered, possibly redelivered (same ``event_id``) and late.  Every job's
current event is the one with the greatest ``ts``, ties by greatest
``event_id``; it is found with one ``max_by`` aggregate per job (a partial,
map-side combined aggregation), never with a global sort.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.text import (SUBMITTED_PATTERN, TASK_PATTERN, state_norm, strip_ws)
from helixframe.session import cut_lineage

BAD_STATES = ["fail", "node_fail"]
QUEUE_CAP = 100
QUEUE_WARN = 80


def distinct_events(events: DataFrame) -> DataFrame:
    """Redelivered copies share every column, so one row per event_id is kept."""
    return events.dropDuplicates(["event_id"])


def current_events(events: DataFrame) -> DataFrame:
    """The current event of every job: greatest ts, ties by greatest event_id."""
    cols = [c for c in events.columns if c != "job_id"]
    w = F.max_by(F.struct(*cols), F.struct("ts", "event_id")).alias("e")
    return events.groupBy("job_id").agg(w).select("job_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def job_states(events: DataFrame) -> DataFrame:
    """``(job_id, state_text, state_norm)`` of every job's current event."""
    cur = current_events(events.select("job_id", "ts", "event_id", "state_text"))
    return cur.select("job_id", "state_text", state_norm("state_text").alias("state_norm"))


def record_token(record, key: str) -> F.Column:
    """Value of the first ``key=value`` token of a white-space separated record."""
    r = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract(r, rf"(?:^|\s){key}=(\S*)", 1)


def job_record_fields(events: DataFrame) -> DataFrame:
    """``(event_id, key, value)``: record tokens split at the first '=', first key wins."""
    ev = events.select("event_id", "record").dropDuplicates(["event_id"])
    toks = ev.select("event_id", F.posexplode(F.split(strip_ws("record"), r"\s+")).alias("pos", "tok"))
    toks = toks.where(F.col("tok").contains("="))
    kv = toks.select("event_id", "pos", F.substring_index("tok", "=", 1).alias("key"),
                     F.expr("substr(tok, instr(tok, '=') + 1)").alias("value"))
    return kv.groupBy("event_id", "key").agg(F.min_by("value", "pos").alias("value"))


def job_facts(events: DataFrame) -> DataFrame:
    """Owner, name, state and work directory of every plain job, from its live record where that has them.

    The live record is that of the latest event.  Owner and state fall back to that event's own columns, name and
    work directory to the newest record that names them.  Array tasks and job ranges are left out.
    """
    key = F.struct("ts", "event_id")
    owner = F.substring_index(record_token("record", "UserId"), "(", 1)
    rows = events.where(F.col("job_id").rlike("^[0-9]+$")).select(
        "job_id", key.alias("at"), "user_name", "state_text", owner.alias("owner"),
        *[record_token("record", k).alias(k) for k in ("JobState", "JobName", "WorkDir")])

    def newest(name: str) -> F.Column:
        return F.max(F.when(F.col(name) != "", F.struct("at", name)))[name]

    facts = rows.groupBy("job_id").agg(
        F.max_by(F.struct("owner", "user_name", "JobState", "state_text"), "at").alias("e"),
        newest("JobName").alias("job_name"), newest("WorkDir").alias("work_dir"))
    empty = F.lit("")
    return (facts.select("job_id", F.coalesce(F.nullif("e.owner", empty), "e.user_name").alias("owner"), "job_name",
                         F.coalesce(F.nullif("e.JobState", empty), "e.state_text").alias("raw_state"), "work_dir")
            .select("job_id", "owner", "job_name", "raw_state", state_norm("raw_state").alias("state"), "work_dir"))


def queue_usage(events: DataFrame) -> DataFrame:
    """``(user_name, queued, level)``: queued jobs per user against the cap."""
    cur = current_events(events.select("job_id", "ts", "event_id", "state_text", "user_name"))
    st = state_norm("state_text")
    g = cur.groupBy("user_name").agg(
        F.count_distinct(F.when(st.isin("pending", "running"), F.col("job_id"))).alias("queued"))
    return g.select("user_name", "queued", _load_level("queued").alias("level"))


def _load_level(c) -> F.Column:
    q = F.col(c) if isinstance(c, str) else c
    return F.when(q >= QUEUE_CAP, "refuse").when(q >= QUEUE_WARN, "warn").otherwise("ok")


def predecessors(depends_on) -> F.Column:
    """Distinct predecessor ids named after 'afterok:' (':'-separated)."""
    d = F.col(depends_on) if isinstance(depends_on, str) else depends_on
    text = F.regexp_extract(d, r"afterok:(.*)$", 1)
    return F.array_distinct(F.filter(F.split(text, ":"), lambda x: x != ""))


def dependency_edges(events: DataFrame) -> DataFrame:
    """``(job_id, after_id)`` from every job's current event."""
    cur = current_events(events.select("job_id", "ts", "event_id", "depends_on"))
    e = cur.select("job_id", F.explode(predecessors("depends_on")).alias("after_id"))
    return e.where(F.col("job_id") != F.col("after_id")).distinct()


def _verdict(state) -> F.Column:
    s = F.col(state) if isinstance(state, str) else state
    return (F.when(s.isin(*BAD_STATES), "refuse").when(s.isNull(), "missing")
            .when(s == "complete", "warn").otherwise("wait"))


def dependency_check(events: DataFrame) -> DataFrame:
    """``(job_id, after_id, after_state, verdict)`` for every dependency edge."""
    states = job_states(events).select(F.col("job_id").alias("after_id"), F.col("state_norm").alias("after_state"))
    e = dependency_edges(events).join(states, "after_id", "left")
    return e.select("job_id", "after_id", "after_state", _verdict("after_state").alias("verdict"))


def stuck_jobs(events: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """``(job_id, root, depth)`` of pending jobs that can never run.

    A job is blocked when a predecessor failed or has no events, or is itself
    blocked.  Labels (least root, least depth) are propagated along the
    dependency edges until they stop changing; each round is one join and one
    aggregation, and lineage is cut every few rounds.
    """
    states = job_states(events).select("job_id", "state_norm")
    edges = dependency_check(events).select("job_id", "after_id", "after_state").cache()
    bad = edges.where(F.col("after_state").isNull() | F.col("after_state").isin(*BAD_STATES))
    labels = (bad.groupBy("job_id")
              .agg(F.min("after_id").alias("root"), F.lit(1).alias("depth")))
    labels = cut_lineage(labels)
    for i in count():
        via = (edges.join(labels.withColumnRenamed("job_id", "after_id"), "after_id")
               .select("job_id", "root", (F.col("depth") + 1).alias("depth")))
        nxt = (labels.unionByName(via).groupBy("job_id")
               .agg(F.min("root").alias("root"), F.min("depth").alias("depth")))
        nxt = cut_lineage(nxt) if (i + 1) % checkpoint_every == 0 else nxt.cache()
        changed = (nxt.join(labels, ["job_id", "root", "depth"], "left_anti").limit(1).count())
        labels = nxt
        if changed == 0:
            break
    out = labels.join(states.where(F.col("state_norm") == "pending"), "job_id", "left_semi")
    return out.select("job_id", "root", F.col("depth").cast("int"))


def _user_token(record) -> tuple[F.Column, F.Column]:
    m = r"(?:^|\s)UserId=([^\s(]*)\((\d+)\)"
    r = F.col(record)
    return F.regexp_extract(r, m, 1), F.regexp_extract(r, m, 2).try_cast("int")


def job_ownership(events: DataFrame, requests: DataFrame) -> DataFrame:
    """``(job_id, request_id, record_user, record_uid, owner_ok, severity)`` per job with a request."""
    cur = current_events(events.select("job_id", "ts", "event_id", "request_id", "record"))
    cur = cur.where(F.col("request_id").isNotNull())
    name, uid = _user_token("record")
    rq = requests.select("request_id", F.col("user_name").alias("req_user"), F.col("uid").alias("req_uid"))
    j = cur.select("job_id", "request_id", name.alias("record_user"), uid.alias("record_uid")).join(rq, "request_id", "left")
    ok = F.coalesce((F.col("record_user") == F.col("req_user")) | (F.col("record_uid") == F.col("req_uid")), F.lit(False))
    return j.select("job_id", "request_id", "record_user", "record_uid", ok.alias("owner_ok"),
                    F.when(ok, "none").otherwise("error").alias("severity"))


def latest_step(run_log: DataFrame) -> DataFrame:
    """``(request_id, step, pattern, line_no)``: last submission line, else last task line."""
    a = F.col("line").rlike(SUBMITTED_PATTERN)
    b = F.col("line").rlike(TASK_PATTERN)
    lines = (run_log.select("request_id", "line_no", "line")
             .where(a | b)
             .select("request_id", "line_no",
                     F.when(a, F.lit("A")).otherwise(F.lit("B")).alias("pattern"),
                     strip_ws(F.when(a, F.regexp_extract("line", SUBMITTED_PATTERN, 1))
                              .otherwise(F.regexp_extract("line", TASK_PATTERN, 1))).alias("step")))
    rank = F.struct((F.col("pattern") == "A").alias("is_a"), F.col("line_no"))
    g = lines.groupBy("request_id").agg(F.max_by(F.struct("step", "pattern", "line_no"), rank).alias("w"))
    return g.select("request_id", F.col("w.step").alias("step"), F.col("w.pattern").alias("pattern"),
                    F.col("w.line_no").alias("line_no"))


def _dep_summary(events: DataFrame) -> DataFrame:
    """Per job with predecessors: flags for failed, missing and complete predecessors."""
    d = dependency_check(events)
    return d.groupBy("job_id").agg(
        F.max(F.col("after_state").isin(*BAD_STATES)).alias("any_bad"),
        F.max(F.col("after_state").isNull()).alias("any_missing"),
        F.max(F.col("after_state") == "complete").alias("any_complete"))


def run_status_audit(events: DataFrame, run_log: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per job: state, reason, step, owner check, work dir and dependency verdict."""
    cur = current_events(events.select("job_id", "ts", "event_id", "request_id", "state_text",
                                       "reason", "depends_on", "record"))
    steps = latest_step(run_log).select("request_id", "step")
    rq = requests.select("request_id", F.col("user_name").alias("req_user"), F.col("uid").alias("req_uid"))
    name, uid = _user_token("record")
    deps = _dep_summary(events)
    j = (cur.join(steps, "request_id", "left").join(rq, "request_id", "left")
         .join(deps, "job_id", "left"))
    owner = F.when(F.col("request_id").isNull(), F.lit(None)).otherwise(
        F.coalesce((name == F.col("req_user")) | (uid == F.col("req_uid")), F.lit(False)))
    dep = (F.when(F.col("depends_on").isNull(), F.lit(None))
           .when(F.coalesce("any_bad", F.lit(False)), "refuse")
           .when(F.coalesce("any_missing", F.lit(False)), "missing").otherwise("ok"))
    wd = F.when(record_token("record", "WorkDir") != "", record_token("record", "WorkDir"))
    return j.select("job_id", "request_id", state_norm("state_text").alias("state"), "reason", "step",
                    owner.alias("owner_ok"), wd.alias("work_dir"), dep.alias("dep_verdict"))


def submit_preflight(events: DataFrame) -> DataFrame:
    """Per pending job: queue load of its user, predecessor verdict and the combined verdict."""
    cur = current_events(events.select("job_id", "ts", "event_id", "user_name", "state_text", "depends_on"))
    cur = cur.withColumn("state", state_norm("state_text"))
    load = cur.groupBy("user_name").agg(
        F.count_distinct(F.when(F.col("state").isin("pending", "running"), F.col("job_id"))).alias("queued"))
    deps = _dep_summary(events)
    j = cur.where(F.col("state") == "pending").join(load, "user_name", "left").join(deps, "job_id", "left")
    dep = (F.when(F.coalesce("any_bad", F.lit(False)), "refuse")
           .when(F.coalesce("any_missing", F.lit(False)), "error")
           .when(F.coalesce("any_complete", F.lit(False)), "warn").otherwise("ok"))
    j = j.select("job_id", "user_name", F.coalesce("queued", F.lit(0)).cast("bigint").alias("queued"),
                 dep.alias("dep"))
    j = j.withColumn("load", _load_level("queued"))
    order = F.array(F.lit("refuse"), F.lit("error"), F.lit("warn"), F.lit("ok"))
    worst = F.try_element_at(order, F.least(F.array_position(order, F.col("load")),
                                        F.array_position(order, F.col("dep"))).cast("int"))
    return j.select("job_id", "user_name", "queued", "load", "dep", worst.alias("verdict"))


# Reference SQL (DuckDB, tables as views) stating what the scheduler audits return.
STATE_NORM_SQL = """CASE
    WHEN upper(split_part(regexp_extract(coalesce(state_text, ''), '^\\s*(\\S*)', 1), '+', 1)) = '' THEN 'unknown'
    ELSE CASE upper(split_part(regexp_extract(coalesce(state_text, ''), '^\\s*(\\S*)', 1), '+', 1))
        WHEN 'PENDING' THEN 'pending' WHEN 'RUNNING' THEN 'running' WHEN 'COMPLETED' THEN 'complete'
        WHEN 'FAILED' THEN 'fail' WHEN 'CANCELLED' THEN 'fail' WHEN 'TIMEOUT' THEN 'fail'
        WHEN 'OUT_OF_MEMORY' THEN 'fail' WHEN 'NODE_FAIL' THEN 'node_fail'
        ELSE lower(split_part(regexp_extract(coalesce(state_text, ''), '^\\s*(\\S*)', 1), '+', 1)) END END"""

_CURRENT_EVENTS_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, event_id DESC) AS rn_
        FROM (SELECT DISTINCT * FROM job_events)) WHERE rn_ = 1
"""

JOB_STATES_SQL = f"""
SELECT job_id, state_text, {STATE_NORM_SQL} AS state_norm FROM ({_CURRENT_EVENTS_SQL})
"""

QUEUE_USAGE_SQL = f"""
WITH s AS (SELECT job_id, user_name, {STATE_NORM_SQL} AS st FROM ({_CURRENT_EVENTS_SQL})),
g AS (SELECT user_name, count(DISTINCT job_id) FILTER (WHERE st IN ('pending', 'running')) AS queued
      FROM s GROUP BY user_name)
SELECT user_name, queued,
       CASE WHEN queued >= 100 THEN 'refuse' WHEN queued >= 80 THEN 'warn' ELSE 'ok' END AS level
FROM g
"""

DEPENDENCY_CHECK_SQL = f"""
WITH cur AS ({_CURRENT_EVENTS_SQL}),
e AS (SELECT DISTINCT job_id, unnest(list_distinct(list_filter(
          string_split(regexp_extract(depends_on, 'afterok:(.*)$', 1), ':'), lambda x: x <> ''))) AS after_id
      FROM cur WHERE depends_on IS NOT NULL),
st AS (SELECT job_id AS after_id, {STATE_NORM_SQL} AS after_state FROM cur)
SELECT e.job_id, e.after_id, st.after_state,
       CASE WHEN after_state IN ('fail', 'node_fail') THEN 'refuse' WHEN after_state IS NULL THEN 'missing'
            WHEN after_state = 'complete' THEN 'warn' ELSE 'wait' END AS verdict
FROM e LEFT JOIN st USING (after_id) WHERE e.job_id <> e.after_id
"""

LATEST_STEP_SQL = r"""
WITH l AS (
  SELECT request_id, line_no,
         CASE WHEN regexp_matches(line, 'Submitted process > ') THEN 'A' ELSE 'B' END AS pattern,
         trim(CASE WHEN regexp_matches(line, 'Submitted process > ')
                   THEN regexp_extract(line, 'Submitted process > (.*?)(?: \(.*)?$', 1)
                   ELSE regexp_extract(line, '\[[^\]/]+/[^\]]+\] process > (.*?)(?: \(.*)?$', 1) END) AS step
  FROM run_log
  WHERE regexp_matches(line, 'Submitted process > ') OR regexp_matches(line, '\[[^\]/]+/[^\]]+\] process > ')),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY pattern = 'A' DESC, line_no DESC) AS rn FROM l)
SELECT request_id, step, pattern, line_no FROM r WHERE rn = 1
"""

JOB_RECORD_FIELDS_SQL = r"""
WITH ev AS (SELECT event_id, any_value(record) AS record FROM job_events GROUP BY event_id),
t AS (SELECT event_id, unnest(regexp_split_to_array(trim(record, ' \t'), '\s+')) AS tok,
             generate_subscripts(regexp_split_to_array(trim(record, ' \t'), '\s+'), 1) AS pos FROM ev),
kv AS (SELECT event_id, pos, split_part(tok, '=', 1) AS key, substr(tok, strpos(tok, '=') + 1) AS value
       FROM t WHERE contains(tok, '='))
SELECT event_id, key, arg_min(value, pos) AS value FROM kv GROUP BY event_id, key
"""

JOB_FACTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, nullif(regexp_extract(record, '(?:^|\\s)UserId=([^\\s(]*)', 1), '') AS o,
             nullif(regexp_extract(record, '(?:^|\\s)JobState=(\\S*)', 1), '') AS s,
             nullif(regexp_extract(record, '(?:^|\\s)JobName=(\\S*)', 1), '') AS n,
             nullif(regexp_extract(record, '(?:^|\\s)WorkDir=(\\S*)', 1), '') AS w
           FROM job_events WHERE regexp_full_match(job_id, '[0-9]+')),
l AS (SELECT job_id, first(coalesce(o, user_name) ORDER BY ts DESC, event_id DESC) AS owner,
             first(n ORDER BY ts DESC, event_id DESC) FILTER (n IS NOT NULL) AS job_name,
             first(coalesce(s, state_text) ORDER BY ts DESC, event_id DESC) AS raw_state,
             first(w ORDER BY ts DESC, event_id DESC) FILTER (w IS NOT NULL) AS work_dir FROM e GROUP BY job_id),
u AS (SELECT *, upper(split_part(regexp_extract(raw_state, '\\S+'), '+', 1)) AS word FROM l)
SELECT job_id, owner, job_name, raw_state, CASE WHEN word = 'PENDING' THEN 'pending' WHEN word = 'RUNNING' THEN 'running'
       WHEN word = 'COMPLETED' THEN 'complete' WHEN word IN ('FAILED', 'CANCELLED', 'TIMEOUT', 'OUT_OF_MEMORY') THEN 'fail'
       WHEN word = 'NODE_FAIL' THEN 'node_fail' WHEN word = '' THEN 'unknown' ELSE lower(word) END AS state, work_dir FROM u
"""
