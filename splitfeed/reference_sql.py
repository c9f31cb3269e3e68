"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes the same rows as the job of the same name, over the stored tables
registered as views under their table names. The SQL reads the tables independently of
the Spark code (DuckDB's own JSON functions, its own MD5 and date arithmetic), so a match
checks the Spark plans rather than restating them.
"""

# Wide-view member readings over one detail value: a JSON object or NULL.
_DETAIL_MEMBERS = """
  d AS (
    SELECT id, oid AS detail_oid, name, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM org_history_detail
  ),
  m AS (
    SELECT *,
           json_extract(j, '$.employeeStatus') AS m_status,
           json_extract(j, '$.employeeType') AS m_type,
           json_extract(j, '$.mainDepartment') AS m_main,
           json_extract(j, '$.department') AS m_dept,
           json_extract(json_extract(j, '$.onBoardingDate'), '$."$date"') AS m_onb,
           json_extract(json_extract(j, '$.probationDate'), '$."$date"') AS m_prob
    FROM d
  ),
  x AS (
    SELECT *,
      CASE json_type(m_status) WHEN 'VARCHAR' THEN json_extract_string(m_status, '$')
           WHEN 'NULL' THEN NULL ELSE m_status::VARCHAR END AS employeeStatus,
      CASE json_type(m_type) WHEN 'VARCHAR' THEN json_extract_string(m_type, '$')
           WHEN 'NULL' THEN NULL ELSE m_type::VARCHAR END AS employeeType,
      CASE json_type(m_main) WHEN 'VARCHAR' THEN json_extract_string(m_main, '$')
           WHEN 'NULL' THEN NULL ELSE m_main::VARCHAR END AS mainDepartment,
      CASE json_type(m_dept) WHEN 'VARCHAR' THEN json_extract_string(m_dept, '$')
           WHEN 'NULL' THEN NULL ELSE m_dept::VARCHAR END AS department,
      CASE json_type(m_onb) WHEN 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string(m_onb, '$') AS BIGINT),
                                                         TRY_CAST(trunc(TRY_CAST(json_extract_string(m_onb, '$') AS DOUBLE)) AS BIGINT))
           WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'BOOLEAN' THEN NULL
           ELSE TRY_CAST(trunc(m_onb::DOUBLE) AS BIGINT) END AS onboarding_ms,
      CASE json_type(m_prob) WHEN 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string(m_prob, '$') AS BIGINT),
                                                          TRY_CAST(trunc(TRY_CAST(json_extract_string(m_prob, '$') AS DOUBLE)) AS BIGINT))
           WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'BOOLEAN' THEN NULL
           ELSE TRY_CAST(trunc(m_prob::DOUBLE) AS BIGINT) END AS probation_ms
    FROM m
  ),
  t AS (
    SELECT *,
      strftime(epoch_ms(CAST(floor(onboarding_ms / 1000) * 1000 AS BIGINT) + 28800000), '%Y-%m-%d %H:%M:%S') AS onBoardingDate,
      strftime(epoch_ms(CAST(floor(probation_ms / 1000) * 1000 AS BIGINT) + 28800000), '%Y-%m-%d %H:%M:%S') AS probationDate
    FROM x
  )
"""

JSON_STRING_FIELDS = f"""
WITH {_DETAIL_MEMBERS}
SELECT id, employeeStatus, employeeType, mainDepartment FROM t
"""

JSON_FRAGMENT_FIELD = f"""
WITH {_DETAIL_MEMBERS}
SELECT id, department FROM t
"""

JSON_NESTED_BIGINT = f"""
WITH {_DETAIL_MEMBERS}
SELECT id, onboarding_ms, probation_ms FROM t
"""

UNIX_TIME_FORMAT = f"""
WITH {_DETAIL_MEMBERS}
SELECT id, onBoardingDate, probationDate FROM t
"""

WIDE_VIEW = f"""
WITH {_DETAIL_MEMBERS},
  e AS (SELECT *, unnest(refKey) AS _key FROM org_history)
SELECT e.oid, e._class, e.corpId, e._delete, e.effectDate, e.effectVersion, e.empId, e.gmtCreate,
       e.gmtModified, e.invalidDate, e.operate, e.operateType, e.syncDingTalk, t.name,
       t.employeeStatus, t.employeeType, t.onBoardingDate, t.probationDate, t.department,
       t.mainDepartment
FROM e LEFT JOIN t ON t.id = e._key
"""

UNNEST_REF_KEYS = """
SELECT *, unnest(refKey) AS _key FROM org_history
"""

LEFT_JOIN_DETAILS = """
WITH e AS (SELECT oid, unnest(refKey) AS _key FROM org_history)
SELECT e.oid, e._key, d.id, d.oid AS detail_oid, d.name, d.value
FROM e LEFT JOIN org_history_detail d ON d.id = e._key
"""

DETAIL_SURROGATE_KEY = """
SELECT id, oid, name, md5(name || oid) AS key, md5(name || oid) = id AS matches
FROM (SELECT DISTINCT id, oid, name FROM org_history_detail WHERE name IS NOT NULL)
"""

UNREACHABLE_DETAILS = """
SELECT d.id, d.oid, d.name, d.value
FROM org_history_detail d
WHERE d.id NOT IN (SELECT k FROM (SELECT unnest(refKey) AS k FROM org_history) WHERE k IS NOT NULL)
"""

DANGLING_REF_KEYS = """
SELECT DISTINCT oid, ref_key
FROM (SELECT oid, unnest(refKey) AS ref_key FROM org_history)
WHERE NOT EXISTS (SELECT 1 FROM org_history_detail WHERE id = ref_key)
"""

DEDUPE_REDELIVERIES = """
SELECT seq, received_at, raw, copies
FROM (
  SELECT seq, received_at, raw, count(*) OVER (PARTITION BY seq) AS copies,
         row_number() OVER (PARTITION BY seq ORDER BY received_at, raw NULLS FIRST) AS rn
  FROM change_events
)
WHERE rn = 1
"""

CONFLICTING_COPIES = """
SELECT seq, count(*) AS copies,
       count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS variants
FROM change_events
GROUP BY seq
HAVING count(*) > 1 AND count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) > 1
"""

# Per log offset stored more than once: copies and the first-to-last delivery delay.
REDELIVERY_LATENCY = """
SELECT seq, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000.0 AS delay_seconds
FROM change_events
GROUP BY seq
HAVING count(*) > 1
"""

ALL = {
    "wide_view": WIDE_VIEW,
    "wide_view_custom": WIDE_VIEW,
    "unnest_ref_keys": UNNEST_REF_KEYS,
    "left_join_details": LEFT_JOIN_DETAILS,
    "json_string_fields": JSON_STRING_FIELDS,
    "json_fragment_field": JSON_FRAGMENT_FIELD,
    "json_nested_bigint": JSON_NESTED_BIGINT,
    "unix_time_format": UNIX_TIME_FORMAT,
    "detail_surrogate_key": DETAIL_SURROGATE_KEY,
    "unreachable_details": UNREACHABLE_DETAILS,
    "dangling_ref_keys": DANGLING_REF_KEYS,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES,
    "conflicting_copies": CONFLICTING_COPIES,
    "redelivery_latency": REDELIVERY_LATENCY,
}


# ---- decoding of the change log -------------------------------------------------------------
# Stages: one message per seq; the envelope; the document it carries; the reject reason;
# accepted changes; typed main rows of accepted upserts.
_KNOWN_MEMBERS = ("['_id', '_id_$oid', '_class', 'corpId', 'delete', 'effectDate_$date', 'effectVersion', "
                  "'empId', 'gmtCreate_$date', 'gmtModified_$date', 'invalidDate_$date', 'operate', "
                  "'operateType', 'syncDingTalk']")
_PROJECTED = ["_class", "corpId", "delete", "effectDate_$date", "effectVersion", "empId", "gmtCreate_$date",
              "gmtModified_$date", "invalidDate_$date", "operate", "operateType", "syncDingTalk"]


def _member(name: str) -> str:
    return f"""json_extract(d, '$."{name}"')"""


def _lenient_text(name: str) -> str:
    m = _member(name)
    return (f"CASE json_type({m}) WHEN 'VARCHAR' THEN json_extract_string({m}, '$') WHEN 'NULL' THEN 'null' "
            f"WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE {m}::VARCHAR END")


def _lenient_long(name: str) -> str:
    m = _member(name)
    s = f"json_extract_string({m}, '$')"
    return (f"CASE json_type({m}) WHEN 'UBIGINT' THEN TRY_CAST({m}::VARCHAR AS BIGINT) "
            f"WHEN 'BIGINT' THEN TRY_CAST({m}::VARCHAR AS BIGINT) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(trunc({m}::DOUBLE) AS BIGINT) "
            f"WHEN 'VARCHAR' THEN coalesce(TRY_CAST({s} AS BIGINT), TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT), 0) "
            f"WHEN 'BOOLEAN' THEN CASE WHEN {m}::VARCHAR = 'true' THEN 1 ELSE 0 END "
            f"ELSE CASE WHEN {m} IS NOT NULL THEN 0 END END")


def _local_time(name: str) -> str:
    return f"epoch_ms(({_lenient_long(name)}) + 28800000)"


def _flag(name: str) -> str:
    m = _member(name)
    trimmed = f"regexp_replace(json_extract_string({m}, '$'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (f"CASE json_type({m}) WHEN 'BOOLEAN' THEN {m}::VARCHAR = 'true' "
            f"WHEN 'VARCHAR' THEN coalesce({trimmed} = 'true', false) "
            f"WHEN 'UBIGINT' THEN {m}::VARCHAR <> '0' WHEN 'BIGINT' THEN {m}::VARCHAR <> '0' "
            f"ELSE CASE WHEN {m} IS NOT NULL THEN false END END")


_VERSION_INT = f"""CASE WHEN ({_lenient_long('effectVersion')}) BETWEEN -2147483648 AND 2147483647
                       THEN ({_lenient_long('effectVersion')}) END"""

# Typed main columns and refKey of a document held in JSON column d.
_UPS_COLUMNS = f"""      {_lenient_text('_class')} AS _class,
      {_lenient_text('corpId')} AS corpId,
      {_lenient_text('delete')} AS _delete,
      {_local_time('effectDate_$date')} AS effectDate,
      CASE WHEN ({_VERSION_INT}) BETWEEN -128 AND 127 THEN CAST(({_VERSION_INT}) AS TINYINT) END AS effectVersion,
      {_lenient_text('empId')} AS empId,
      {_local_time('gmtCreate_$date')} AS gmtCreate,
      {_local_time('gmtModified_$date')} AS gmtModified,
      {_local_time('invalidDate_$date')} AS invalidDate,
      {_lenient_text('operate')} AS operate,
      {_lenient_text('operateType')} AS operateType,
      {_flag('syncDingTalk')} AS syncDingTalk,
      CAST({_VERSION_INT} AS INTEGER) AS version_int,
      list_sort(list_transform(list_filter(json_keys(d), lambda k: NOT list_contains({_KNOWN_MEMBERS}, k)),
                               lambda k: md5(k || oid))) AS refKey"""

_DECODED = f"""
  msg AS ({DEDUPE_REDELIVERIES}),
  env AS (
    SELECT seq, received_at, raw,
           CASE WHEN json_valid(raw) AND json_type(raw::JSON) = 'OBJECT' THEN raw::JSON END AS e
    FROM msg
  ),
  f AS (
    SELECT *,
      CASE WHEN json_type(json_extract(e, '$.operationType')) = 'VARCHAR'
           THEN json_extract_string(e, '$.operationType') END AS op,
      json_extract_string(e, '$.ns.db') AS db,
      json_extract_string(e, '$.ns.coll') AS coll,
      CASE WHEN json_type(json_extract(e, '$.fullDocument')) = 'VARCHAR'
           THEN json_extract_string(e, '$.fullDocument') END AS full_text,
      CASE WHEN json_type(json_extract(e, '$.documentKey')) = 'VARCHAR'
           THEN json_extract_string(e, '$.documentKey') END AS key_text
    FROM env
  ),
  g AS (
    SELECT *, CASE WHEN op IN ('insert', 'update') THEN full_text WHEN op = 'delete' THEN key_text END AS doc_text
    FROM f
  ),
  h AS (
    SELECT *, CASE WHEN json_valid(doc_text) AND json_type(doc_text::JSON) = 'OBJECT' THEN doc_text::JSON END AS d
    FROM g
  ),
  dups AS (
    SELECT h.seq, count(*) - count(DISTINCT (t.parent, t.key)) AS n_dup
    FROM h, LATERAL json_tree(h.d) t
    WHERE h.d IS NOT NULL
    GROUP BY h.seq
  ),
  r AS (
    SELECT h.*,
      CASE WHEN json_type(json_extract(d, '$._id')) = 'OBJECT'
            AND json_type(json_extract(d, '$._id."$oid"')) = 'VARCHAR'
           THEN json_extract_string(d, '$._id."$oid"') END AS oid,
      CASE WHEN e IS NULL OR op IS NULL THEN 'malformed_envelope'
           WHEN op NOT IN ('insert', 'update', 'delete') THEN 'unsupported_operation'
           WHEN d IS NULL OR coalesce(dups.n_dup, 0) > 0 THEN 'bad_document'
           WHEN coalesce(json_type(json_extract(d, '$._id')), '') <> 'OBJECT'
             OR coalesce(json_type(json_extract(d, '$._id."$oid"')), '') <> 'VARCHAR' THEN 'missing_key'
           WHEN op IN ('insert', 'update') AND ({' OR '.join(f'{_member(n)} IS NULL' for n in _PROJECTED)})
             THEN 'missing_field'
      END AS reason
    FROM h LEFT JOIN dups USING (seq)
  ),
  decoded AS (
    SELECT seq, received_at, raw, op, CASE WHEN reason IS NULL OR reason NOT IN ('malformed_envelope', 'unsupported_operation', 'bad_document') THEN oid END AS oid,
           db, coll, CASE WHEN reason IS NULL AND op IN ('insert', 'update') THEN d END AS doc, d, reason,
           CASE WHEN reason IS NULL AND db = 'test' AND coll = 'collection' THEN 'accepted'
                WHEN reason IS NOT NULL AND (reason = 'malformed_envelope' OR (db = 'test' AND coll = 'collection')) THEN 'rejected'
                ELSE 'filtered' END AS status
    FROM r
  ),
  acc AS (SELECT * FROM decoded WHERE status = 'accepted'),
  ups AS (
    SELECT seq, oid, d, received_at,
{_UPS_COLUMNS}
    FROM acc WHERE op IN ('insert', 'update')
  ),
  dels AS (SELECT seq, oid FROM acc WHERE op = 'delete'),
  changes AS (
    SELECT seq, 0 AS __op, oid, _class, corpId, _delete, effectDate, effectVersion, empId, gmtCreate,
           gmtModified, invalidDate, operate, operateType, syncDingTalk, refKey FROM ups
    UNION ALL
    SELECT seq, 1 AS __op, oid, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM dels
  ),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY seq DESC) AS rn FROM changes
  ),
  current_main AS (
    SELECT seq, oid, _class, corpId, _delete, effectDate, effectVersion, empId, gmtCreate, gmtModified,
           invalidDate, operate, operateType, syncDingTalk, refKey
    FROM ranked WHERE rn = 1 AND __op = 0
  ),
  details AS (
    SELECT ups.seq, md5(t.key || ups.oid) AS id, ups.oid, t.key AS name, t.value::VARCHAR AS value
    FROM ups, LATERAL json_each(ups.d) t
    WHERE NOT list_contains({_KNOWN_MEMBERS}, t.key)
  )
"""

_MAIN_OUT = ("seq, oid, _class, corpId, _delete, effectDate, effectVersion, empId, gmtCreate, gmtModified, "
             "invalidDate, operate, operateType, syncDingTalk, refKey")

DECODE_ENVELOPES = f"WITH {_DECODED} SELECT seq, op, oid, db, coll, doc::VARCHAR AS doc, reason FROM decoded"
MALFORMED_RECORDS = f"WITH {_DECODED} SELECT seq, raw, reason FROM decoded WHERE status = 'rejected'"
NAMESPACE_FILTER = f"""WITH {_DECODED} SELECT seq, raw FROM decoded
WHERE coalesce(reason, '') <> 'malformed_envelope' AND db = 'test' AND coll = 'collection'"""
DISPATCH_OPERATIONS = f"""WITH {_DECODED} SELECT seq, oid, op,
CASE WHEN op = 'delete' THEN 'delete' ELSE 'upsert' END AS branch FROM acc"""
DECODE_DOCUMENTS = f"WITH {_DECODED} SELECT seq, op, d::VARCHAR AS doc FROM acc"
EXTRACT_OBJECT_ID = f"WITH {_DECODED} SELECT seq, oid FROM acc"
PROJECT_MAIN_ROWS = f"WITH {_DECODED} SELECT {_MAIN_OUT} FROM ups"
EPOCH_MILLIS_TO_LOCAL = f"WITH {_DECODED} SELECT seq, effectDate, gmtCreate, gmtModified, invalidDate FROM ups"
COERCE_FIELDS = f"WITH {_DECODED} SELECT seq, corpId, version_int, effectVersion, syncDingTalk FROM ups"
REF_KEY_ARRAY = f"WITH {_DECODED} SELECT seq, oid, refKey FROM ups"
UNPIVOT_DETAIL_ROWS = f"WITH {_DECODED} SELECT seq, id, oid, name, value FROM details"
APPEND_DETAILS = UNPIVOT_DETAIL_ROWS
DELETE_TOMBSTONES = f"WITH {_DECODED} SELECT seq, oid, 1 AS __op FROM dels"
TAG_OPERATIONS = f"WITH {_DECODED} SELECT * FROM changes"
UPSERT_BY_KEY = f"""WITH {_DECODED} SELECT {_MAIN_OUT} FROM (
  SELECT *, row_number() OVER (PARTITION BY oid ORDER BY seq DESC) AS rn FROM ups) WHERE rn = 1"""
DELETE_BY_KEY = f"""WITH {_DECODED}
SELECT r.oid, r.seq, EXISTS (SELECT 1 FROM ups u WHERE u.oid = r.oid AND u.seq < r.seq) AS had_upsert
FROM ranked r WHERE rn = 1 AND __op = 1"""
REPLICATE_BATCH = f"WITH {_DECODED} SELECT * FROM current_main"
STREAM_REPLICATE = REPLICATE_BATCH
STREAM_RESUME = REPLICATE_BATCH
REPLICATE_FAIL_FAST_CLEAN = REPLICATE_BATCH
CURRENT_DETAILS = f"""WITH {_DECODED} SELECT id, seq, oid, name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM details) WHERE rn = 1"""
COMPACT_DETAILS = f"""WITH {_DECODED} SELECT id, seq, oid, name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM details) c
WHERE rn = 1 AND id IN (SELECT unnest(refKey) FROM current_main)"""
REJECT_SUMMARY = f"""WITH {_DECODED} SELECT reason, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM decoded WHERE status = 'rejected' GROUP BY reason"""
NAMESPACE_INVENTORY = f"""WITH {_DECODED} SELECT db, coll, count(*) AS messages,
coalesce(db = 'test' AND coll = 'collection', false) AS selected
FROM decoded WHERE coalesce(reason, '') <> 'malformed_envelope' GROUP BY db, coll"""
HOT_KEYS_TOPK = f"""WITH {_DECODED} SELECT oid, changes, CAST(row_number() OVER (ORDER BY changes DESC, oid) AS INTEGER) AS rank
FROM (SELECT oid, count(*) AS changes FROM acc GROUP BY oid) ORDER BY changes DESC, oid LIMIT 10"""
KEY_LIFECYCLE = f"""WITH {_DECODED} SELECT oid, min(seq) AS first_seq, max(seq) AS last_seq,
  count(*) FILTER (WHERE op = 'insert') AS inserts, count(*) FILTER (WHERE op = 'update') AS updates,
  count(*) FILTER (WHERE op = 'delete') AS deletes,
  arg_max(op <> 'delete', seq) AS live,
  coalesce(max(seq) FILTER (WHERE op <> 'delete') > min(seq) FILTER (WHERE op = 'delete'), false) AS revived
FROM acc GROUP BY oid"""
LATE_CHANGES = f"""WITH {_DECODED} SELECT c.seq, c.oid, c.op, c.received_at, max(o.seq) AS overtaken_by
FROM acc c JOIN acc o ON o.oid = c.oid AND o.seq > c.seq AND o.received_at < c.received_at
GROUP BY c.seq, c.oid, c.op, c.received_at"""
DYNAMIC_FIELD_CATALOG = f"""WITH {_DECODED} SELECT name, count(*) AS documents, count(DISTINCT oid) AS keys,
  min(seq) AS first_seq, max(seq) AS last_seq,
  list_sort(list_distinct(list(CASE json_type(value::JSON) WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END))) AS json_types
FROM details GROUP BY name"""
CDC_WIDE_VIEW = WIDE_VIEW.replace("FROM org_history_detail", "FROM (WITH " + _DECODED + " SELECT * FROM details)").replace(
    "FROM org_history)", "FROM (WITH " + _DECODED + " SELECT * FROM current_main))")

# The main table after the lower median of the distinct log offsets.
STATE_AS_OF_SEQ = f"""WITH {_DECODED},
  offsets AS (
    SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos, count(*) OVER () AS n
    FROM (SELECT DISTINCT seq FROM change_events)
  ),
  cut AS (SELECT seq AS as_of FROM offsets WHERE pos = (n - 1) // 2),
  ranked_at AS (
    SELECT c.*, row_number() OVER (PARTITION BY oid ORDER BY seq DESC) AS rn_at
    FROM changes c, cut WHERE c.seq <= cut.as_of
  )
SELECT {_MAIN_OUT} FROM ranked_at WHERE rn_at = 1 AND __op = 0"""

# The stored main table with the change log merged in: keys without accepted changes keep
# their stored row (seq NULL); the others take their last change, deletes removing them.
MERGE_INTO_MAIN = f"""WITH {_DECODED}
SELECT {_MAIN_OUT} FROM current_main
UNION ALL
SELECT NULL::BIGINT AS seq, oid, _class, corpId, _delete, effectDate, effectVersion, empId, gmtCreate,
       gmtModified, invalidDate, operate, operateType, syncDingTalk, refKey
FROM org_history WHERE oid NOT IN (SELECT oid FROM changes)"""

# Replication with whole-document replacements accepted as upserts.
_DECODED_WITH_REPLACE = (_DECODED.replace("op IN ('insert', 'update')", "op IN ('insert', 'update', 'replace')")
                         .replace("op NOT IN ('insert', 'update', 'delete')",
                                  "op NOT IN ('insert', 'update', 'replace', 'delete')"))
REPLACE_AS_UPSERT = f"WITH {_DECODED_WITH_REPLACE} SELECT * FROM current_main"

# The replicated wide view with only the latest stored value of each detail id.
CDC_WIDE_VIEW_CURRENT = WIDE_VIEW.replace(
    "FROM org_history_detail",
    "FROM (WITH " + _DECODED + " SELECT * FROM details "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)").replace(
    "FROM org_history)", "FROM (WITH " + _DECODED + " SELECT * FROM current_main))")

# Every output record of the accepted changes with its target table.
ROUTE_TABLES = f"""WITH {_DECODED}
SELECT 'org_history' AS target, seq, oid, NULL::VARCHAR AS id, CASE WHEN op = 'delete' THEN 1 ELSE 0 END AS __op
FROM acc
UNION ALL
SELECT 'org_history_detail' AS target, seq, oid, id, 0 AS __op FROM details"""


# Strict readings: unusable member values give NULL instead of a default.
def _strict_text(name: str) -> str:
    m = _member(name)
    return (f"CASE json_type({m}) WHEN 'VARCHAR' THEN json_extract_string({m}, '$') "
            f"WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE {m}::VARCHAR END")


def _text_long(s: str) -> str:
    return f"coalesce(TRY_CAST({s} AS BIGINT), TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT))"


def _strict_long(name: str) -> str:
    m = _member(name)
    wrapped = f"""json_extract({m}, '$."$numberLong"')"""
    return (f"CASE json_type({m}) WHEN 'UBIGINT' THEN TRY_CAST({m}::VARCHAR AS BIGINT) "
            f"WHEN 'BIGINT' THEN TRY_CAST({m}::VARCHAR AS BIGINT) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(trunc({m}::DOUBLE) AS BIGINT) "
            f"WHEN 'VARCHAR' THEN {_text_long(f'json_extract_string({m}, chr(36))')} "
            f"WHEN 'OBJECT' THEN CASE WHEN json_keys({m}) = ['$numberLong'] AND json_type({wrapped}) = 'VARCHAR' "
            f"THEN {_text_long(f'json_extract_string({wrapped}, chr(36))')} END "
            f"END")


def _strict_flag(name: str) -> str:
    m = _member(name)
    return (f"CASE json_type({m}) WHEN 'BOOLEAN' THEN {m}::VARCHAR = 'true' "
            f"WHEN 'VARCHAR' THEN CASE json_extract_string({m}, '$') WHEN 'true' THEN true WHEN 'false' THEN false END "
            f"WHEN 'UBIGINT' THEN CASE {m}::VARCHAR WHEN '1' THEN true WHEN '0' THEN false END "
            f"WHEN 'BIGINT' THEN CASE {m}::VARCHAR WHEN '1' THEN true WHEN '0' THEN false END END")


def _strict_time(name: str) -> str:
    return f"epoch_ms(({_strict_long(name)}) + 28800000)"


STRICT_COERCION = f"""WITH {_DECODED}
SELECT seq, oid,
  {_strict_text('_class')} AS _class,
  {_strict_text('corpId')} AS corpId,
  {_strict_text('delete')} AS _delete,
  {_strict_time('effectDate_$date')} AS effectDate,
  CASE WHEN ({_strict_long('effectVersion')}) BETWEEN -128 AND 127
       THEN CAST(({_strict_long('effectVersion')}) AS TINYINT) END AS effectVersion,
  {_strict_text('empId')} AS empId,
  {_strict_time('gmtCreate_$date')} AS gmtCreate,
  {_strict_time('gmtModified_$date')} AS gmtModified,
  {_strict_time('invalidDate_$date')} AS invalidDate,
  {_strict_text('operate')} AS operate,
  {_strict_text('operateType')} AS operateType,
  {_strict_flag('syncDingTalk')} AS syncDingTalk,
  refKey
FROM ups"""

# One row of counts reconciling the stored log with what replication wrote or rejected.
INGEST_SUMMARY = f"""WITH {_DECODED},
  late AS (SELECT c.seq FROM acc c JOIN acc o ON o.oid = c.oid AND o.seq > c.seq AND o.received_at < c.received_at
           GROUP BY c.seq, c.oid),
  referenced AS (SELECT DISTINCT unnest(refKey) AS id FROM current_main),
  counts AS (
    SELECT (SELECT count(*) FROM change_events) AS rows,
           (SELECT count(*) FROM msg) AS messages,
           (SELECT count(*) FROM decoded WHERE status = 'rejected') AS rejected,
           (SELECT count(*) FROM decoded WHERE status = 'filtered') AS filtered,
           (SELECT count(*) FROM acc WHERE op = 'insert') AS inserts,
           (SELECT count(*) FROM acc WHERE op = 'update') AS updates,
           (SELECT count(*) FROM acc WHERE op = 'delete') AS deletes,
           (SELECT count(DISTINCT oid) FROM acc) AS keys,
           (SELECT count(*) FROM current_main) AS main_rows,
           (SELECT count(*) FROM current_main WHERE len(refKey) = 0) AS empty_refkey,
           (SELECT count(*) FROM details) AS detail_rows,
           (SELECT count(*) FROM details WHERE id NOT IN (SELECT id FROM referenced)) AS unreachable,
           (SELECT count(*) FROM late) AS late
  )
SELECT rows, messages, rows - messages AS redelivered, rejected, filtered, inserts, updates, deletes, keys,
       main_rows, empty_refkey, detail_rows, unreachable, late
FROM counts"""

# Member values that lenient conversion replaced by a default, one row per (change, column).
def _numeric(name: str) -> str:
    m = _member(name)
    return (f"(json_type({m}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') OR (json_type({m}) = 'VARCHAR' AND "
            f"{_text_long(f'json_extract_string({m}, chr(36))')} IS NOT NULL))")


def _anomaly(column: str, name: str, kind: str) -> str:
    return (f"SELECT seq, oid, '{column}' AS \"column\", {kind} AS kind, {_member(name)}::VARCHAR AS raw_value FROM ups")


_TEXT_MEMBERS = [("_class", "_class"), ("corpId", "corpId"), ("_delete", "delete"), ("empId", "empId"),
                 ("operate", "operate"), ("operateType", "operateType")]
_DATE_MEMBERS = [("effectDate", "effectDate_$date"), ("gmtCreate", "gmtCreate_$date"),
                 ("gmtModified", "gmtModified_$date"), ("invalidDate", "invalidDate_$date")]
_FLAG_TRIMMED = ("regexp_replace(json_extract_string(" + _member("syncDingTalk")
                 + ", '$'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')")
_ANOMALY_PARTS = (
    [_anomaly(c, n, f"CASE json_type({_member(n)}) WHEN 'NULL' THEN 'null_as_text' "
                    f"WHEN 'OBJECT' THEN 'container_as_text' WHEN 'ARRAY' THEN 'container_as_text' END")
     for c, n in _TEXT_MEMBERS]
    + [_anomaly(c, n, f"CASE WHEN NOT {_numeric(n)} THEN 'date_default' END") for c, n in _DATE_MEMBERS]
    + [_anomaly("effectVersion", "effectVersion",
                f"CASE WHEN NOT {_numeric('effectVersion')} THEN 'version_default' "
                f"WHEN NOT (({_lenient_long('effectVersion')}) BETWEEN -128 AND 127) THEN 'version_overflow' END"),
       _anomaly("syncDingTalk", "syncDingTalk",
                f"CASE WHEN NOT (json_type({_member('syncDingTalk')}) IN ('BOOLEAN', 'UBIGINT', 'BIGINT') "
                f"OR (json_type({_member('syncDingTalk')}) = 'VARCHAR' AND {_FLAG_TRIMMED} IN ('true', 'false'))) "
                f"THEN 'boolean_default' END")])
COERCION_ANOMALIES = (f"WITH {_DECODED}, anomalies AS ("
                      + "\n  UNION ALL\n  ".join(_ANOMALY_PARTS)
                      + ') SELECT seq, oid, "column", kind, raw_value FROM anomalies WHERE kind IS NOT NULL')

# JSON load lines: main changes (upserts with every column, tombstones with the key) and
# detail rows with their value nested; dates as local text with trailing :00.000 or .000 dropped.
def _load_time(column: str) -> str:
    return f"regexp_replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%g'), '(:00)?[.]000$', '')"


JSON_LOAD_EXPORT = f"""WITH {_DECODED}
SELECT 'org_history' AS target, seq,
  CASE WHEN __op = 0 THEN json_object('__op', 0, 'oid', oid, '_class', _class, 'corpId', corpId,
         '_delete', _delete, 'effectDate', {_load_time('effectDate')}, 'effectVersion', effectVersion,
         'empId', empId, 'gmtCreate', {_load_time('gmtCreate')}, 'gmtModified', {_load_time('gmtModified')},
         'invalidDate', {_load_time('invalidDate')}, 'operate', operate, 'operateType', operateType,
         'syncDingTalk', syncDingTalk, 'refKey', refKey)
       ELSE json_object('__op', 1, 'oid', oid) END::VARCHAR AS line
FROM changes
UNION ALL
SELECT 'org_history_detail' AS target, seq,
  json_object('__op', 0, 'id', id, 'oid', oid, 'name', name, 'value', value::JSON)::VARCHAR AS line
FROM details"""

# The export applied as inserts before every change, then the change log.
_WS = "' \t\n\r'"
_SNAPSHOT = f"""
  sn AS (
    SELECT line_no, CASE WHEN json_valid(trim(doc, {_WS})) AND json_type(trim(doc, {_WS})::JSON) = 'OBJECT'
                         THEN trim(doc, {_WS})::JSON END AS d
    FROM snapshot_docs
  ),
  sn_dups AS (
    SELECT sn.line_no, count(*) - count(DISTINCT (t.parent, t.key)) AS n_dup
    FROM sn, LATERAL json_tree(sn.d) t WHERE sn.d IS NOT NULL GROUP BY sn.line_no
  ),
  sn_acc AS (
    SELECT sn.line_no, json_extract_string(d, '$._id."$oid"') AS oid, d
    FROM sn LEFT JOIN sn_dups USING (line_no)
    WHERE d IS NOT NULL AND coalesce(n_dup, 0) = 0
      AND json_type(json_extract(d, '$._id')) = 'OBJECT' AND json_type(json_extract(d, '$._id."$oid"')) = 'VARCHAR'
      AND NOT ({' OR '.join(f'{_member(n)} IS NULL' for n in _PROJECTED)})
  ),
  sn_ups AS (SELECT line_no, oid, {_UPS_COLUMNS} FROM sn_acc)"""
_APPLIED_COLUMNS = ("_class, corpId, _delete, effectDate, effectVersion, empId, gmtCreate, gmtModified, invalidDate, "
                    "operate, operateType, syncDingTalk, refKey")
SNAPSHOT_BACKFILL = f"""WITH {_DECODED}, {_SNAPSHOT},
  applied AS (
    SELECT line_no, NULL::BIGINT AS seq, 0 AS __op, oid, {_APPLIED_COLUMNS}, 0 AS src, line_no AS pos FROM sn_ups
    UNION ALL
    SELECT NULL::BIGINT AS line_no, seq, __op, oid, {_APPLIED_COLUMNS}, 1 AS src, seq AS pos FROM changes
  ),
  ranked_all AS (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY src DESC, pos DESC) AS rn_all FROM applied)
SELECT line_no, {_MAIN_OUT} FROM ranked_all WHERE rn_all = 1 AND __op = 0"""

# The change log as stored: every row once, unchanged.
CHANGE_STREAM_SCAN = "SELECT seq, received_at, raw FROM change_events"

# The replicated main table restricted to rows that keep the declared key limits.
DISTRIBUTED_TABLES = f"WITH {_DECODED} SELECT * FROM current_main WHERE oid IS NOT NULL AND length(oid) <= 24"


# Keys on which the export (last line per key) and the stored main table disagree.
def _refkey_set(side: str) -> str:
    return (f"[list_sort(list_distinct({side}.refKey))::VARCHAR, "
            f"(len({side}.refKey) > len(list_filter({side}.refKey, lambda x: x IS NOT NULL)))::VARCHAR]")


_RECONCILED = ["_class", "corpId", "_delete", "effectDate", "effectVersion", "empId", "gmtCreate", "gmtModified",
               "invalidDate", "operate", "operateType", "syncDingTalk"]
_DIFFS = ", ".join(
    [f"CASE WHEN e.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _RECONCILED]
    + [f"CASE WHEN {_refkey_set('e')} IS DISTINCT FROM {_refkey_set('s')} THEN 'refKey' END"])
SNAPSHOT_RECONCILE = f"""WITH {_SNAPSHOT},
  latest AS (SELECT * FROM sn_ups QUALIFY row_number() OVER (PARTITION BY oid ORDER BY line_no DESC) = 1),
  joined AS (
    SELECT coalesce(e.oid, s.oid) AS oid, e.oid IS NOT NULL AS in_e, s.oid IS NOT NULL AS in_s,
           list_sort(list_filter([{_DIFFS}], lambda x: x IS NOT NULL)) AS diff
    FROM latest e FULL OUTER JOIN org_history s ON e.oid = s.oid
  ),
  classified AS (
    SELECT oid,
           CASE WHEN in_e AND NOT in_s THEN 'missing_in_table' WHEN in_s AND NOT in_e THEN 'extra_in_table'
                WHEN len(diff) > 0 THEN 'different' END AS status,
           CASE WHEN in_e AND in_s THEN diff ELSE []::VARCHAR[] END AS diff
    FROM joined
  )
SELECT oid, status, diff FROM classified WHERE status IS NOT NULL"""

# Each accepted upsert's dynamic fields as a name to JSON text map; empty when it has none.
SPLIT_DYNAMIC_FIELDS = f"""WITH {_DECODED},
  field_maps AS (SELECT seq, map_from_entries(list({{'k': name, 'v': value}})) AS fields FROM details GROUP BY seq)
SELECT u.seq, u.oid, coalesce(m.fields, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS fields
FROM ups u LEFT JOIN field_maps m ON m.seq = u.seq"""

# Export lines validated as documents; accepted lines numbered just below the lowest change
# seq, in line_no order (seq = lowest change seq - 1 - highest line_no + line_no).
SNAPSHOT_SCAN = f"""WITH {_SNAPSHOT},
  bounds AS (
    SELECT coalesce((SELECT min(seq) FROM change_events), 0) AS first_seq,
           coalesce((SELECT max(line_no) FROM snapshot_docs), 0) AS last_line
  ),
  checked AS (
    SELECT sn.line_no, CASE WHEN coalesce(n_dup, 0) = 0 THEN d END AS d
    FROM sn LEFT JOIN sn_dups USING (line_no)
  ),
  sr AS (
    SELECT line_no,
      CASE WHEN json_type(json_extract(d, '$._id')) = 'OBJECT' AND json_type(json_extract(d, '$._id."$oid"')) = 'VARCHAR'
           THEN json_extract_string(d, '$._id."$oid"') END AS oid,
      CASE WHEN d IS NULL THEN 'bad_document'
           WHEN coalesce(json_type(json_extract(d, '$._id')), '') <> 'OBJECT'
             OR coalesce(json_type(json_extract(d, '$._id."$oid"')), '') <> 'VARCHAR' THEN 'missing_key'
           WHEN {' OR '.join(f'{_member(n)} IS NULL' for n in _PROJECTED)} THEN 'missing_field'
      END AS reason
    FROM checked
  )
SELECT line_no, oid, reason, CASE WHEN reason IS NULL THEN first_seq - 1 - last_line + line_no END AS seq
FROM sr, bounds"""

# Per key, each upsert's dynamic-field values against those of the key's previous upsert.
FIELD_VALUE_HISTORY = f"""WITH {_DECODED},
  u AS (SELECT seq, oid, lag(seq) OVER (PARTITION BY oid ORDER BY seq) AS prev_seq FROM ups),
  cur AS (SELECT u.oid, u.seq, d.name, d.value FROM u JOIN details d ON d.seq = u.seq),
  prv AS (SELECT u.oid, u.seq, d.name, d.value AS prev_value FROM u JOIN details d ON d.seq = u.prev_seq),
  paired AS (
    SELECT coalesce(c.oid, p.oid) AS oid, coalesce(c.name, p.name) AS name, coalesce(c.seq, p.seq) AS seq,
           c.value, p.prev_value
    FROM cur c FULL OUTER JOIN prv p ON c.seq = p.seq AND c.name = p.name
  )
SELECT oid, name, seq, value, prev_value FROM paired WHERE value IS DISTINCT FROM prev_value"""

# Every accepted upsert with the seq of its key's next change and its number among the key's upserts.
DOCUMENT_VERSIONS = f"""WITH {_DECODED},
  field_maps AS (SELECT seq, map_from_entries(list({{'k': name, 'v': value}})) AS fields FROM details GROUP BY seq),
  spans AS (SELECT seq, __op, lead(seq) OVER w AS to_seq, CAST(sum(1 - __op) OVER w AS BIGINT) AS version
            FROM changes WINDOW w AS (PARTITION BY oid ORDER BY seq))
SELECT u.oid, u.seq AS from_seq, s.to_seq, s.version, {_APPLIED_COLUMNS},
       coalesce(m.fields, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS fields
FROM ups u JOIN spans s ON s.seq = u.seq AND s.__op = 0 LEFT JOIN field_maps m ON m.seq = u.seq"""

# Members of the deciding document's dynamic fields; of several values that of the first field name counts.
DOCUMENT_PROFILE = f"""WITH {_DECODED}, {_DETAIL_MEMBERS.replace("oid AS detail_oid", "seq AS detail_seq").replace("org_history_detail", "details")},
  merged AS (SELECT detail_seq, {', '.join(f"arg_min({c}, name) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in (
      "employeeStatus", "employeeType", "onBoardingDate", "probationDate", "department", "mainDepartment"))}
             FROM t GROUP BY detail_seq)
SELECT c.* EXCLUDE (refKey), merged.* EXCLUDE (detail_seq) FROM current_main c LEFT JOIN merged ON detail_seq = c.seq"""

# Department sets of a key's neighbouring changes, compared text by text.
DEPARTMENT_MOVEMENTS = f"""WITH {_DECODED},
  named AS (SELECT seq, json_extract(CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END, '$.department') AS v FROM details),
  texts AS (SELECT seq, unnest(CASE json_type(v) WHEN 'VARCHAR' THEN [v] WHEN 'ARRAY' THEN v::JSON[] END) AS v FROM named),
  held AS (SELECT DISTINCT seq, json_extract_string(v, '$') AS department FROM texts WHERE json_type(v) = 'VARCHAR'),
  steps AS (SELECT seq, oid, lag(seq) OVER w AS before, lead(seq) OVER w AS after FROM changes WINDOW w AS (PARTITION BY oid ORDER BY seq)),
  moves AS (
    SELECT s.oid, h.department, before IS NULL OR (before, department) NOT IN (SELECT (seq, department) FROM held) AS entry,
           FALSE AS "exit", after IS NULL AS now FROM steps s JOIN held h ON h.seq = s.seq
    UNION ALL
    SELECT s.oid, h.department, FALSE, (s.seq, department) NOT IN (SELECT (seq, department) FROM held), FALSE
    FROM steps s JOIN held h ON h.seq = s.before
  )
SELECT department, count(*) FILTER (WHERE entry) AS entries, count(*) FILTER (WHERE "exit") AS exits,
       count(*) FILTER (WHERE now) AS headcount, count(DISTINCT oid) AS documents FROM moves GROUP BY department"""

# A full run that takes replace as update, plain text _id as key, and NULL for missing members.
_REPAIRED = _DECODED_WITH_REPLACE
for _old, _new in (
    ("""CASE WHEN json_type(json_extract(d, '$._id')) = 'OBJECT'""",
     """CASE WHEN json_type(json_extract(d, '$._id')) = 'VARCHAR' THEN json_extract_string(d, '$._id')
           WHEN json_type(json_extract(d, '$._id')) = 'OBJECT'"""),
    ("""WHEN coalesce(json_type(json_extract(d, '$._id')), '') <> 'OBJECT'
             OR coalesce(json_type(json_extract(d, '$._id."$oid"')), '') <> 'VARCHAR'""",
     """WHEN coalesce(json_type(json_extract(d, '$._id')), '') <> 'VARCHAR'
             AND coalesce(json_type(json_extract(d, '$._id."$oid"')), '') <> 'VARCHAR'"""),
    (f"({' OR '.join(f'{_member(n)} IS NULL' for n in _PROJECTED)})", "FALSE"),
):
    assert _old in _REPAIRED
    _REPAIRED = _REPAIRED.replace(_old, _new)
REPLAY_REJECTS = f"WITH {_REPAIRED} SELECT * FROM current_main"

# Rows of the warehouse that differ from the state after the export and the log.
WAREHOUSE_RESYNC = f"""WITH wanted AS ({SNAPSHOT_BACKFILL})
SELECT CASE WHEN w.oid IS NULL THEN 1 ELSE 0 END AS __op, coalesce(w.oid, o.oid) AS oid,
       {', '.join(f'w.{c}' for c in _APPLIED_COLUMNS.split(', '))}
FROM wanted w FULL JOIN org_history o ON w.oid = o.oid
WHERE w.oid IS NULL OR o.oid IS NULL OR list_sort(w.refKey) IS DISTINCT FROM list_sort(o.refKey)
   OR {' OR '.join(f'w.{c} IS DISTINCT FROM o.{c}' for c in _APPLIED_COLUMNS.split(', ')[:-1])}"""

# Kept messages: no upserts of keys whose last change is a delete, and no rejects that name such a key.
ERASE_DELETED_DOCUMENTS = f"""WITH {_DECODED},
  erased AS (SELECT oid FROM ranked WHERE rn = 1 AND __op = 1),
  words AS (SELECT seq, unnest(regexp_extract_all(raw, '[0-9A-Za-z]+')) AS word FROM decoded WHERE status = 'rejected')
SELECT seq, received_at, raw FROM decoded
WHERE seq NOT IN (SELECT seq FROM ups WHERE oid IN (SELECT oid FROM erased))
  AND seq NOT IN (SELECT seq FROM words WHERE word IN (SELECT oid FROM erased))"""

# The last change of each key within its collection, every collection of the log being selected.
STREAM_DATABASE = f"""WITH {_DECODED.replace("db = 'test' AND coll = 'collection'", "db IS NOT NULL AND coll IS NOT NULL")},
  last_changes AS (
    SELECT d.db, d.coll, c.*, row_number() OVER (PARTITION BY d.db, d.coll, c.oid ORDER BY c.seq DESC) AS n
    FROM changes c JOIN decoded d ON d.seq = c.seq
  )
SELECT db, coll, {_MAIN_OUT} FROM last_changes WHERE n = 1 AND __op = 0"""

# State of each key at the end of every day on which it got changes, against the state before that day.
VERSIONED_MAIN_TABLE = f"""WITH {_DECODED},
  days AS (SELECT c.oid, CAST(m.received_at AS DATE) AS load_day, max(seq) AS top FROM changes c JOIN msg m USING (seq) GROUP BY ALL),
  steps AS (
    SELECT load_day, max(top) OVER w AS now, max(top) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM days WINDOW w AS (PARTITION BY oid ORDER BY load_day)
  )
SELECT load_day, n.oid, CASE WHEN n.__op = 1 THEN 'delete' WHEN b.__op = 0 THEN 'update' ELSE 'insert' END AS change,
       CASE WHEN n.__op = 0 THEN n.seq END AS seq, {', '.join(f'n.{c}' for c in _APPLIED_COLUMNS.split(', '))}
FROM steps JOIN changes n ON n.seq = now LEFT JOIN changes b ON b.seq = before
WHERE now IS DISTINCT FROM before AND (n.__op = 0 OR b.__op = 0)"""

# The field's value in the deciding document, and refKey without the field's id.
PROMOTE_FIELD = f"""WITH {_DECODED}
SELECT c.* REPLACE (list_filter(c.refKey, lambda k: k <> md5('workInfo' || c.oid)) AS refKey), d.value AS workInfo
FROM current_main c LEFT JOIN details d ON d.seq = c.seq AND d.name = 'workInfo'"""

# Each change against the state that the key's previous change, or the export, left.
LOST_CHANGES = f"""WITH {_DECODED},
  lines AS ({SNAPSHOT_SCAN}),
  steps AS (SELECT seq, oid, op, lag(seq) OVER w AS prev_seq, lag(op) OVER w AS prev_op FROM acc WINDOW w AS (PARTITION BY oid ORDER BY seq)),
  states AS (
    SELECT *, CASE WHEN prev_seq IS NULL THEN oid IN (SELECT oid FROM lines WHERE reason IS NULL) ELSE prev_op <> 'delete' END AS there FROM steps
  ),
  words AS (SELECT seq, unnest(regexp_extract_all(raw, '[0-9A-Za-z]+')) AS word FROM decoded WHERE status = 'rejected'),
  line_words AS (SELECT unnest(regexp_extract_all(doc, '[0-9A-Za-z]+')) AS word FROM snapshot_docs JOIN lines USING (line_no) WHERE reason IS NOT NULL)
SELECT seq, oid, CASE op WHEN 'insert' THEN 'insert_existing' WHEN 'update' THEN 'update_missing' ELSE 'delete_missing' END AS kind, prev_seq,
       CASE WHEN EXISTS (SELECT 1 FROM words w WHERE w.word = s.oid AND w.seq < s.seq AND w.seq > coalesce(s.prev_seq, -9223372036854775808))
              OR (prev_seq IS NULL AND oid IN (SELECT word FROM line_words WHERE word IS NOT NULL)) THEN 'quarantined' ELSE 'lost' END AS cause
FROM states s WHERE there = (op = 'insert')"""

# Distinct employees between each two neighbouring times of a department, equal neighbours joined.
DEPARTMENT_HEADCOUNT_TIMELINE = f"""WITH {_DECODED},
  strict AS ({STRICT_COERCION}),
  named AS (SELECT seq, json_extract(CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END, '$.department') AS v FROM details),
  texts AS (SELECT seq, unnest(CASE json_type(v) WHEN 'VARCHAR' THEN [v] WHEN 'ARRAY' THEN v::JSON[] END) AS v FROM named),
  held AS (SELECT DISTINCT seq, json_extract_string(v, '$') AS department FROM texts WHERE json_type(v) = 'VARCHAR'),
  periods AS (
    SELECT department, s.empId, s.effectDate AS a, s.invalidDate AS b
    FROM current_main c JOIN strict s ON s.seq = c.seq JOIN held h ON h.seq = c.seq WHERE s.empId IS NOT NULL AND s.effectDate < s.invalidDate
  ),
  times AS (SELECT department, a AS t FROM periods UNION SELECT department, b FROM periods),
  slots AS (SELECT department, t, lead(t) OVER (PARTITION BY department ORDER BY t) AS u FROM times),
  counted AS (SELECT s.department, t, u, count(DISTINCT empId) AS n FROM slots s LEFT JOIN periods p
                ON p.department = s.department AND p.a <= t AND p.b > t WHERE u IS NOT NULL GROUP BY ALL),
  marked AS (SELECT *, n IS DISTINCT FROM lag(n) OVER (PARTITION BY department ORDER BY t) AS fresh FROM counted),
  runs AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY department ORDER BY t) AS run FROM marked)
SELECT department, min(t) AS from_time, max(u) AS to_time, any_value(n) AS headcount FROM runs WHERE n > 0 GROUP BY department, run"""

# Delays between source time and delivery, per UTC hour of source time.
REPLICATION_FRESHNESS = f"""WITH {_DECODED},
  sent AS (
    SELECT acc.seq, epoch_ms(acc.received_at) AS arrived, CASE WHEN json_type(json_extract(e, '$.source.ts_ms')) IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(e, '$.source.ts_ms') AS BIGINT) END AS ms
    FROM acc JOIN env USING (seq)
  ),
  delays AS (SELECT seq, date_trunc('hour', epoch_ms(ms)) AS hour, arrived - ms AS delay FROM sent),
  late AS ({LATE_CHANGES})
SELECT hour, count(*) AS changes, count(late.seq) AS overtaken, quantile_disc(delay, 0.5) AS median_ms,
       quantile_disc(delay, 0.95) AS p95_ms, max(delay) AS max_ms
FROM delays LEFT JOIN late ON late.seq = delays.seq GROUP BY hour"""

ALL.update({
    "decode_envelopes": DECODE_ENVELOPES,
    "malformed_records": MALFORMED_RECORDS,
    "namespace_filter": NAMESPACE_FILTER,
    "dispatch_operations": DISPATCH_OPERATIONS,
    "decode_documents": DECODE_DOCUMENTS,
    "extract_object_id": EXTRACT_OBJECT_ID,
    "project_main_rows": PROJECT_MAIN_ROWS,
    "epoch_millis_to_local": EPOCH_MILLIS_TO_LOCAL,
    "coerce_fields": COERCE_FIELDS,
    "ref_key_array": REF_KEY_ARRAY,
    "unpivot_detail_rows": UNPIVOT_DETAIL_ROWS,
    "append_details": APPEND_DETAILS,
    "delete_tombstones": DELETE_TOMBSTONES,
    "tag_operations": TAG_OPERATIONS,
    "upsert_by_key": UPSERT_BY_KEY,
    "delete_by_key": DELETE_BY_KEY,
    "replicate_batch": REPLICATE_BATCH,
    "stream_replicate": STREAM_REPLICATE,
    "stream_resume": STREAM_RESUME,
    "compact_main": STREAM_REPLICATE,
    "current_details": CURRENT_DETAILS,
    "compact_details": COMPACT_DETAILS,
    "reject_summary": REJECT_SUMMARY,
    "namespace_inventory": NAMESPACE_INVENTORY,
    "hot_keys_topk": HOT_KEYS_TOPK,
    "key_lifecycle": KEY_LIFECYCLE,
    "late_changes": LATE_CHANGES,
    "dynamic_field_catalog": DYNAMIC_FIELD_CATALOG,
    "cdc_wide_view": CDC_WIDE_VIEW,
    "cdc_wide_view_current": CDC_WIDE_VIEW_CURRENT,
    "state_as_of_seq": STATE_AS_OF_SEQ,
    "merge_into_main": MERGE_INTO_MAIN,
    "replace_as_upsert": REPLACE_AS_UPSERT,
    "route_tables": ROUTE_TABLES,
    "strict_coercion": STRICT_COERCION,
    "ingest_summary": INGEST_SUMMARY,
    "coercion_anomalies": COERCION_ANOMALIES,
    "json_load_export": JSON_LOAD_EXPORT,
    "snapshot_backfill": SNAPSHOT_BACKFILL,
    "snapshot_then_stream": SNAPSHOT_BACKFILL,
    "change_stream_scan": CHANGE_STREAM_SCAN,
    "distributed_tables": DISTRIBUTED_TABLES,
    "snapshot_reconcile": SNAPSHOT_RECONCILE,
    "split_dynamic_fields": SPLIT_DYNAMIC_FIELDS,
    "snapshot_scan": SNAPSHOT_SCAN,
    "field_value_history": FIELD_VALUE_HISTORY,
    "replay_rejects": REPLAY_REJECTS,
    "warehouse_resync": WAREHOUSE_RESYNC,
    "erase_deleted_documents": ERASE_DELETED_DOCUMENTS,
    "versioned_main_table": VERSIONED_MAIN_TABLE,
    "replication_freshness": REPLICATION_FRESHNESS,
    "promote_field": PROMOTE_FIELD,
    "lost_changes": LOST_CHANGES,
    "department_headcount_timeline": DEPARTMENT_HEADCOUNT_TIMELINE,
    "stream_database": STREAM_DATABASE,
    "document_versions": DOCUMENT_VERSIONS,
    "document_profile": DOCUMENT_PROFILE,
    "department_movements": DEPARTMENT_MOVEMENTS,
})
