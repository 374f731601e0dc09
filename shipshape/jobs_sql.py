"""SQL statements of what the jobs return, for checking them on a second engine.

Each constant is a complete DuckDB query over the tables registered as views
under their names (``manifest``, ``manifest_csv``, ``voyages``, ``ports``).
They restate each job's rules in plain SQL, independently of the Spark code,
and the tests compare the two. Jobs whose output schema depends on the data
(one-hot columns) or that need streaming state have no statement here.
"""

from __future__ import annotations

# Passenger columns with NaN read as missing, then exact copies removed.
_DISTINCT = """
raw AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex,
         CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
         SibSp, Parch, Ticket,
         CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS Fare,
         Cabin, Embarked
  FROM manifest
),
dist AS (SELECT DISTINCT * FROM raw)"""

# Title token: text from the first comma to the next full stop, trimmed; empty means none.
_TITLED = """
titled AS (
  SELECT *,
    NULLIF(regexp_replace(regexp_extract(Name, ',\\s*([^.]*)\\.', 1), '^\\s+|\\s+$', '', 'g'), '') AS token
  FROM dist
),
titled2 AS (
  SELECT *,
    CASE WHEN token IN ('Mlle', 'Ms') THEN 'Miss' WHEN token = 'Mme' THEN 'Mrs'
         WHEN token IN ('Mr', 'Miss', 'Mrs', 'Master') THEN token ELSE 'Rare' END AS Title
  FROM titled
)"""

_BASE = (
    "WITH "
    + _DISTINCT
    + ","
    + _TITLED
    + """,
tickets AS (SELECT Ticket, count(*) AS n FROM dist WHERE Ticket IS NOT NULL GROUP BY Ticket),
base AS (
  SELECT d.PassengerId, d.Survived, d.Pclass, d.Name, d.Sex, d.Age, d.SibSp, d.Parch, d.Ticket, d.Fare,
         d.Cabin, d.Embarked, d.Title,
         d.SibSp + d.Parch + 1 AS FamilySize,
         CASE WHEN d.SibSp + d.Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone,
         t.n AS TicketGroupSize,
         d.Fare / t.n AS FarePerPerson,
         CASE WHEN d.Cabin IS NOT NULL THEN 1 ELSE 0 END AS CabinKnown,
         COALESCE(NULLIF(substr(d.Cabin, 1, 1), ''), 'Unknown') AS Deck
  FROM titled2 d LEFT JOIN tickets t ON d.Ticket = t.Ticket
),
medians AS (
  SELECT Sex, Pclass, Title, count(*) AS rows, count(*) FILTER (WHERE Age IS NULL) AS missing_age,
         median(Age) AS median_age
  FROM base WHERE Sex IS NOT NULL AND Pclass IS NOT NULL GROUP BY Sex, Pclass, Title
),
gfill AS (
  SELECT b.*, m.median_age AS gm
  FROM base b LEFT JOIN medians m ON b.Sex = m.Sex AND b.Pclass = m.Pclass AND b.Title = m.Title
),
fb AS (SELECT median(COALESCE(Age, gm)) AS fallback FROM gfill),
md AS (
  SELECT Embarked AS mode FROM base WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
),
featured AS MATERIALIZED (
  SELECT PassengerId, Survived, Pclass, Name, Sex,
         COALESCE(Age, gm, (SELECT fallback FROM fb)) AS Age,
         SibSp, Parch, Ticket, Fare, Cabin,
         COALESCE(Embarked, (SELECT mode FROM md)) AS Embarked,
         Title, FamilySize, IsAlone, TicketGroupSize, FarePerPerson, CabinKnown, Deck,
         Age AS Age_raw,
         CASE WHEN Age IS NOT NULL THEN 'observed' WHEN gm IS NOT NULL THEN 'group'
              WHEN (SELECT fallback FROM fb) IS NOT NULL THEN 'fallback' END AS age_source
  FROM gfill
),
quart AS (
  SELECT quantile_cont(Age, 0.25) AS aq1, quantile_cont(Age, 0.75) AS aq3,
         quantile_cont(Fare, 0.25) AS fq1, quantile_cont(Fare, 0.75) AS fq3
  FROM featured
),
fences AS (
  SELECT 'Age' AS feature, m AS iqr_multiplier, aq1 AS q1, aq3 AS q3, aq3 - aq1 AS iqr,
         aq1 - m * (aq3 - aq1) AS lower_bound, aq3 + m * (aq3 - aq1) AS upper_bound,
         CASE WHEN m = 1.5 THEN 1 ELSE 3 END AS row_order
  FROM quart, (VALUES (1.5::DOUBLE), (3.0::DOUBLE)) v(m)
  UNION ALL
  SELECT 'Fare', m, fq1, fq3, fq3 - fq1, fq1 - m * (fq3 - fq1), fq3 + m * (fq3 - fq1),
         CASE WHEN m = 1.5 THEN 2 ELSE 4 END
  FROM quart, (VALUES (1.5::DOUBLE), (3.0::DOUBLE)) v(m)
),
flagged AS (
  SELECT f.*,
    COALESCE(f.Age < a.lower_bound OR f.Age > a.upper_bound, false) AS age_out,
    COALESCE(f.Fare < r.lower_bound OR f.Fare > r.upper_bound, false) AS fare_out
  FROM featured f,
       (SELECT * FROM fences WHERE feature = 'Age' AND iqr_multiplier = 3.0) a,
       (SELECT * FROM fences WHERE feature = 'Fare' AND iqr_multiplier = 3.0) r
),
readable AS MATERIALIZED (
  SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, Title, Deck,
         CabinKnown, FamilySize, IsAlone, TicketGroupSize, FarePerPerson
  FROM flagged WHERE NOT age_out AND NOT fare_out
)
"""
)

FEATURED_COLUMNS_SQL = (
    "PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, "
    "Title, FamilySize, IsAlone, TicketGroupSize, FarePerPerson, CabinKnown, Deck"
)

TITLE_EXTRACTION_SQL = "WITH " + _DISTINCT + "," + _TITLED + " SELECT PassengerId, Name, token, Title FROM titled2"

TITLE_FREQUENCY_SQL = (
    "WITH " + _DISTINCT + "," + _TITLED + " SELECT token, Title, count(*) AS passengers FROM titled2 GROUP BY token, Title"
)

TICKET_GROUP_SIZES_SQL = (
    "WITH " + _DISTINCT + " SELECT Ticket, count(*) AS group_size, sum(Fare) AS total_fare "
    "FROM dist WHERE Ticket IS NOT NULL GROUP BY Ticket"
)

AGE_GROUP_MEDIANS_SQL = _BASE + "SELECT Sex, Pclass, Title, rows, missing_age, median_age FROM medians"

AGE_IMPUTATION_SQL = _BASE + "SELECT PassengerId, Age_raw, Age, age_source FROM featured"

EMBARKED_IMPUTATION_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest),
md AS (SELECT Embarked AS mode FROM dist WHERE Embarked IS NOT NULL
       GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId, COALESCE(Embarked, (SELECT mode FROM md)) AS Embarked,
       Embarked IS NULL AND (SELECT mode FROM md) IS NOT NULL AS filled
FROM dist
"""

IMPUTATION_AUDIT_SQL = (
    _BASE
    + """
SELECT (SELECT count(*) FROM manifest) - (SELECT count(*) FROM featured) AS duplicate_rows_removed,
       count(*) FILTER (WHERE Age_raw IS NULL) AS age_values_imputed,
       count(*) FILTER (WHERE age_source = 'group') AS age_group_filled,
       count(*) FILTER (WHERE age_source = 'fallback') AS age_fallback_filled,
       (SELECT fallback FROM fb) AS age_fallback_median,
       (SELECT count(*) FROM base WHERE Embarked IS NULL) AS embarked_values_imputed,
       (SELECT mode FROM md) AS embarked_mode
FROM featured
"""
)

FEATURED_MANIFEST_SQL = _BASE + f"SELECT {FEATURED_COLUMNS_SQL} FROM featured"

IQR_FENCES_SQL = (
    _BASE + "SELECT feature, iqr_multiplier, q1, q3, iqr, lower_bound, upper_bound FROM fences"
)

OUTLIER_SUMMARY_SQL = (
    _BASE
    + """
SELECT row_order::BIGINT AS row_order, feature, iqr_multiplier,
       round_even(q1 * 10000, 0) / 10000 AS q1, round_even(q3 * 10000, 0) / 10000 AS q3,
       round_even(iqr * 10000, 0) / 10000 AS iqr,
       round_even(lower_bound * 10000, 0) / 10000 AS lower_bound,
       round_even(upper_bound * 10000, 0) / 10000 AS upper_bound,
       (SELECT count(*) FROM featured x
         WHERE CASE WHEN feature = 'Age' THEN x.Age ELSE x.Fare END < lower_bound
            OR CASE WHEN feature = 'Age' THEN x.Age ELSE x.Fare END > upper_bound) AS outlier_rows,
       iqr_multiplier = 3.0 AS used_for_removal
FROM fences
"""
)

OUTLIER_AUDIT_SQL = (
    _BASE
    + f"""
SELECT {FEATURED_COLUMNS_SQL},
       CASE WHEN age_out AND fare_out THEN 'Age, Fare' WHEN age_out THEN 'Age' ELSE 'Fare' END AS OutlierReason
FROM flagged WHERE age_out OR fare_out
"""
)

OUTLIER_POLICY_IMPACT_SQL = (
    _BASE
    + """,
per_mult AS (
  SELECT m.iqr_multiplier,
         COALESCE(f.Age < a.lower_bound OR f.Age > a.upper_bound, false)
           OR COALESCE(f.Fare < r.lower_bound OR f.Fare > r.upper_bound, false) AS out,
         f.Survived
  FROM featured f, (VALUES (1.5::DOUBLE), (3.0::DOUBLE)) m(iqr_multiplier),
       fences a, fences r
  WHERE a.feature = 'Age' AND a.iqr_multiplier = m.iqr_multiplier
    AND r.feature = 'Fare' AND r.iqr_multiplier = m.iqr_multiplier
)
SELECT iqr_multiplier, count(*) FILTER (WHERE out) AS rows_removed,
       count(*) FILTER (WHERE NOT out) AS rows_kept,
       avg(Survived::DOUBLE) FILTER (WHERE NOT out) AS rate_kept
FROM per_mult GROUP BY iqr_multiplier
"""
)

READABLE_TABLE_SQL = _BASE + "SELECT * FROM readable"

CATEGORY_LEVELS_SQL = (
    _BASE
    + """,
lv AS (
  SELECT 0 AS idx, 'Pclass' AS "column", Pclass::VARCHAR AS level FROM readable
  UNION ALL SELECT 1, 'Sex', Sex FROM readable
  UNION ALL SELECT 2, 'Embarked', Embarked FROM readable
  UNION ALL SELECT 3, 'Title', Title FROM readable
  UNION ALL SELECT 4, 'Deck', Deck FROM readable
),
counted AS (SELECT idx, "column", level, count(*) AS rows FROM lv WHERE level IS NOT NULL GROUP BY ALL)
SELECT "column", level, row_number() OVER (PARTITION BY idx ORDER BY level) AS position,
       "column" || '_' || level AS column_name, rows
FROM counted
"""
)

SCALER_PARAMETERS_SQL = (
    _BASE
    + """,
m AS (
  SELECT 1 AS o, 'Age' AS feature, avg(Age) AS mu, stddev_pop(Age) AS sd FROM readable
  UNION ALL SELECT 2, 'SibSp', avg(SibSp), stddev_pop(SibSp) FROM readable
  UNION ALL SELECT 3, 'Parch', avg(Parch), stddev_pop(Parch) FROM readable
  UNION ALL SELECT 4, 'Fare', avg(Fare), stddev_pop(Fare) FROM readable
  UNION ALL SELECT 5, 'FamilySize', avg(FamilySize), stddev_pop(FamilySize) FROM readable
  UNION ALL SELECT 6, 'TicketGroupSize', avg(TicketGroupSize), stddev_pop(TicketGroupSize) FROM readable
  UNION ALL SELECT 7, 'FarePerPerson', avg(FarePerPerson), stddev_pop(FarePerPerson) FROM readable
)
SELECT feature, mu AS mean_used_by_scaler, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale_used_by_scaler
FROM m ORDER BY o
"""
)

FARE_QUARTILES_BY_CLASS_SQL = (
    _BASE
    + """
SELECT Pclass, count(*) AS rows, count(Fare) AS non_null_fares,
       quantile_cont(Fare, 0.25) AS q1, quantile_cont(Fare, 0.5) AS median, quantile_cont(Fare, 0.75) AS q3
FROM readable WHERE Pclass IS NOT NULL GROUP BY Pclass
"""
)

SURVIVAL_BY_GROUP_SQL = (
    _BASE
    + """
SELECT Sex, Pclass, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       CASE WHEN count(Survived) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Survived = 1))::DOUBLE / count(Survived) END AS rate
FROM readable GROUP BY Sex, Pclass
"""
)

TARGET_RATES_SQL = (
    _BASE
    + """,
s AS (
  SELECT 'raw' AS stage, count(*) AS rows, count(Survived) AS labelled,
         count(*) FILTER (WHERE Survived = 1) AS positives FROM manifest
  UNION ALL
  SELECT 'readable', count(*), count(Survived), count(*) FILTER (WHERE Survived = 1) FROM readable
)
SELECT stage, rows, labelled, positives,
       CASE WHEN labelled = 0 THEN NULL ELSE positives::DOUBLE / labelled END AS rate,
       round_even(CASE WHEN labelled = 0 THEN NULL ELSE positives::DOUBLE / labelled END * 10000, 0) / 10000 AS rate_4
FROM s
"""
)

TARGET_BALANCE_SQL = (
    _BASE
    + """,
s AS (
  SELECT 'raw' AS stage, Survived FROM manifest
  UNION ALL SELECT 'readable', Survived FROM readable
)
SELECT st.stage, c.Survived, count(s.Survived) AS passengers
FROM (VALUES ('raw'), ('readable')) st(stage)
CROSS JOIN (VALUES (0::BIGINT), (1::BIGINT)) c(Survived)
LEFT JOIN s ON s.stage = st.stage AND s.Survived = c.Survived
GROUP BY st.stage, c.Survived
"""
)

NUMERIC_QUANTILES_SQL = (
    "WITH "
    + _DISTINCT
    + """,
v AS (
  SELECT 'Age' AS feature, Age::DOUBLE AS x FROM dist
  UNION ALL SELECT 'Fare', Fare::DOUBLE FROM dist
  UNION ALL SELECT 'SibSp', SibSp::DOUBLE FROM dist
  UNION ALL SELECT 'Parch', Parch::DOUBLE FROM dist
)
SELECT feature, count(x) AS non_null_count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, min(x) AS min, max(x) AS max
FROM v GROUP BY feature
"""
)

DUPLICATE_SUMMARY_SQL = """
WITH g AS (
  SELECT count(*) AS copies FROM manifest
  GROUP BY PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, VoyageId, LoadedAt
)
SELECT COALESCE(sum(copies), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       (COALESCE(sum(copies), 0) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE copies > 1) AS duplicate_groups
FROM g
"""

DUPLICATE_PASSENGER_IDS_SQL = """
WITH g AS (
  SELECT PassengerId, count(*) AS copies FROM manifest
  GROUP BY PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, VoyageId, LoadedAt
)
SELECT PassengerId, sum(copies)::BIGINT AS copies, count(*) AS versions FROM g
GROUP BY PassengerId HAVING sum(copies) > 1
"""

MANIFEST_PREVIEW_SQL = "SELECT * FROM manifest ORDER BY LoadedAt, PassengerId LIMIT 5"

_MANIFEST_NAMES = [
    ("PassengerId", False), ("Survived", False), ("Pclass", False), ("Name", False), ("Sex", False),
    ("Age", True), ("SibSp", False), ("Parch", False), ("Ticket", False), ("Fare", True),
    ("Cabin", False), ("Embarked", False), ("VoyageId", False), ("LoadedAt", False),
]


def _clean(name: str, floating: bool) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if floating else name


_MISSING_UNION = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{n}' AS \"column\", count(*) FILTER (WHERE ({_clean(n, f)}) IS NULL) AS missing_count, "
    f"count(*) AS rows FROM manifest"
    for i, (n, f) in enumerate(_MANIFEST_NAMES)
)

MANIFEST_MISSING_REPORT_SQL = f"""
WITH m AS ({_MISSING_UNION})
SELECT "column", missing_count,
       round_even(missing_count * 100.0 / rows * 100, 0) / 100 AS missing_percent,
       row_number() OVER (ORDER BY missing_count DESC, position) AS rank
FROM m
"""

MISSING_COLUMNS_SQL = f"""
WITH m AS ({_MISSING_UNION})
SELECT "column", missing_count, missing_count::DOUBLE / rows AS missing_share,
       row_number() OVER (ORDER BY missing_count DESC, position) AS rank
FROM m WHERE missing_count > 0
"""

_DTYPES = {"PassengerId": "bigint", "Survived": "bigint", "Pclass": "bigint", "Name": "string", "Sex": "string",
           "Age": "double", "SibSp": "bigint", "Parch": "bigint", "Ticket": "string", "Fare": "double",
           "Cabin": "string", "Embarked": "string", "VoyageId": "bigint", "LoadedAt": "timestamp_ntz"}


def _text(name: str) -> str:
    # Spark renders doubles with a trailing .0 for whole numbers and timestamps without fractions when zero.
    return f"CAST({name} AS VARCHAR)"


MANIFEST_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS "column", '{_DTYPES[n]}' AS dtype, count(*) AS rows,
       count({_clean(n, f)}) AS non_null_count, count(*) - count({_clean(n, f)}) AS missing_count,
       round_even((count(*) - count({_clean(n, f)})) * 100.0 / count(*) * 100, 0) / 100 AS missing_percent,
       count(DISTINCT {_clean(n, f)}) AS unique_values,
       COALESCE(first({_text(n)} ORDER BY LoadedAt, PassengerId) FILTER (WHERE ({_clean(n, f)}) IS NOT NULL), '') AS example_value
FROM manifest"""
    for n, f in _MANIFEST_NAMES
)

EMBARKED_COUNTS_BY_PORT_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest)
SELECT p.PortCode, p.PortName, p.IsActive, count(d.PassengerId) AS passengers
FROM ports p LEFT JOIN dist d ON d.Embarked = p.PortCode
GROUP BY p.PortCode, p.PortName, p.IsActive
"""

COLUMN_MODES_SQL = (
    _BASE
    + """,
v AS (
  SELECT 0 AS position, 'Pclass' AS "column", Pclass::DOUBLE AS num, Pclass::VARCHAR AS value FROM base
  UNION ALL SELECT 1, 'Sex', NULL, Sex FROM base
  UNION ALL SELECT 2, 'Embarked', NULL, Embarked FROM base
  UNION ALL SELECT 3, 'Title', NULL, Title FROM base
  UNION ALL SELECT 4, 'Deck', NULL, Deck FROM base
),
c AS (SELECT position, "column", num, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, num, value) AS k FROM c),
names AS (SELECT * FROM (VALUES (0, 'Pclass'), (1, 'Sex'), (2, 'Embarked'), (3, 'Title'), (4, 'Deck')) t(position, "column"))
SELECT names."column", r.value AS mode, COALESCE(r.n, 0) AS mode_count,
       COALESCE((SELECT sum(n) FROM c WHERE c.position = names.position), 0)::BIGINT AS non_null_count
FROM names LEFT JOIN r ON r.position = names.position AND r.k = 1
"""
)

TICKET_FARE_CONFLICTS_SQL = (
    "WITH "
    + _DISTINCT
    + """
SELECT Ticket, count(*) AS rows, count(DISTINCT Fare) AS fares, min(Fare) AS min_fare, max(Fare) AS max_fare
FROM dist WHERE Ticket IS NOT NULL GROUP BY Ticket HAVING count(DISTINCT Fare) > 1
"""
)

SURVIVAL_BY_TITLE_SQL = (
    _BASE
    + """
SELECT Title, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       CASE WHEN count(Survived) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Survived = 1))::DOUBLE / count(Survived) END AS rate
FROM readable GROUP BY Title
"""
)

MANIFEST_WITH_VOYAGE_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest)
SELECT d.PassengerId, d.VoyageId, d.Embarked, v.ShipName, v.DepartedAt, v.DeparturePort, p.PortName,
       CASE WHEN d.Embarked IS NULL OR v.PortCalls IS NULL THEN NULL
            ELSE list_contains(v.PortCalls, d.Embarked) END AS boards_on_route
FROM dist d LEFT JOIN voyages v ON d.VoyageId = v.VoyageId LEFT JOIN ports p ON d.Embarked = p.PortCode
"""

LATE_MANIFEST_ROWS_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest)
SELECT d.PassengerId, d.VoyageId, v.DepartedAt, d.LoadedAt,
       date_diff('microsecond', v.DepartedAt, d.LoadedAt) / 3600000000.0 AS hours_late
FROM dist d JOIN voyages v ON d.VoyageId = v.VoyageId
WHERE d.LoadedAt > v.DepartedAt
"""

ORPHAN_VOYAGE_ROWS_SQL = """
SELECT VoyageId, count(*) AS rows, count(DISTINCT PassengerId) AS passengers
FROM manifest WHERE VoyageId NOT IN (SELECT VoyageId FROM voyages)
GROUP BY VoyageId
"""

VOYAGE_PROFILE_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest),
per AS (
  SELECT VoyageId, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
         count(Survived) AS labelled,
         count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS missing_age,
         median(Fare) FILTER (WHERE Fare IS NOT NULL AND NOT isnan(Fare)) AS median_fare
  FROM dist GROUP BY VoyageId
)
SELECT v.VoyageId, v.ShipName, COALESCE(p.passengers, 0) AS passengers, COALESCE(p.survivors, 0) AS survivors,
       CASE WHEN COALESCE(p.labelled, 0) = 0 THEN NULL ELSE p.survivors::DOUBLE / p.labelled END AS survival_rate,
       COALESCE(p.missing_age, 0) AS missing_age, p.median_fare,
       COALESCE(p.passengers, 0)::DOUBLE / v.Berths AS load_factor
FROM voyages v LEFT JOIN per p ON v.VoyageId = p.VoyageId
"""

_RULES = """
WITH dist AS (SELECT DISTINCT * FROM manifest),
r AS (
  SELECT PassengerId, LoadedAt,
    Survived IS NULL OR Survived NOT IN (0, 1) AS survived_domain,
    Pclass IS NULL OR Pclass NOT IN (1, 2, 3) AS pclass_domain,
    Sex IS NULL OR Sex NOT IN ('male', 'female') AS sex_domain,
    COALESCE(isnan(Age) OR Age < 0 OR Age > 120, false) AS age_range,
    Fare IS NULL OR isnan(Fare) OR Fare < 0 AS fare_range,
    Embarked IS NOT NULL AND Embarked NOT IN (SELECT PortCode FROM ports) AS embarked_domain,
    VoyageId NOT IN (SELECT VoyageId FROM voyages) AS voyage_known
  FROM dist
)"""

VALUE_DOMAIN_VIOLATIONS_SQL = _RULES + """,
c AS (
  SELECT 1 AS o, 'survived_domain' AS rule, count(*) FILTER (WHERE survived_domain) AS violations FROM r
  UNION ALL SELECT 2, 'pclass_domain', count(*) FILTER (WHERE pclass_domain) FROM r
  UNION ALL SELECT 3, 'sex_domain', count(*) FILTER (WHERE sex_domain) FROM r
  UNION ALL SELECT 4, 'age_range', count(*) FILTER (WHERE age_range) FROM r
  UNION ALL SELECT 5, 'fare_range', count(*) FILTER (WHERE fare_range) FROM r
  UNION ALL SELECT 6, 'embarked_domain', count(*) FILTER (WHERE embarked_domain) FROM r
  UNION ALL SELECT 7, 'voyage_known', count(*) FILTER (WHERE voyage_known) FROM r
)
SELECT rule, violations, violations = 0 AS passed FROM c ORDER BY o
"""

INVALID_ROW_QUARANTINE_SQL = _RULES + """,
b AS (
  SELECT PassengerId, LoadedAt, list_filter([
    CASE WHEN survived_domain THEN 'survived_domain' END, CASE WHEN pclass_domain THEN 'pclass_domain' END,
    CASE WHEN sex_domain THEN 'sex_domain' END, CASE WHEN age_range THEN 'age_range' END,
    CASE WHEN fare_range THEN 'fare_range' END, CASE WHEN embarked_domain THEN 'embarked_domain' END,
    CASE WHEN voyage_known THEN 'voyage_known' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM r
)
SELECT PassengerId, LoadedAt, broken_rules FROM b WHERE len(broken_rules) > 0
"""

DISTINCT_MANIFEST_ROWS_SQL = "SELECT DISTINCT * FROM manifest"

CSV_REDELIVERED_FILES_SQL = """
WITH pairs AS (SELECT DISTINCT file_name, received_at, line_no, line FROM manifest_csv),
per_pair AS (SELECT file_name, line_no, line, count(*) AS holding FROM pairs GROUP BY ALL),
per_file AS (
  SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
         max(received_at) AS last_received
  FROM pairs GROUP BY file_name HAVING count(DISTINCT received_at) > 1
)
SELECT f.file_name, f.deliveries, f.first_received, f.last_received,
       (SELECT min(holding) FROM per_pair p WHERE p.file_name = f.file_name) = f.deliveries AS identical
FROM per_file f
"""

_BOX = """,
stage_values AS (
  SELECT 'raw' AS stage, 'Age' AS feature, PassengerId, CASE WHEN isnan(Age) THEN NULL ELSE Age END AS x FROM manifest
  UNION ALL SELECT 'raw', 'Fare', PassengerId, CASE WHEN isnan(Fare) THEN NULL ELSE Fare END FROM manifest
  UNION ALL SELECT 'readable', 'Age', PassengerId, Age FROM readable
  UNION ALL SELECT 'readable', 'Fare', PassengerId, Fare FROM readable
),
q AS (
  SELECT stage, feature, count(x) AS non_null, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM stage_values GROUP BY stage, feature
),
fenced AS (
  SELECT v.*, q.q1 - 1.5 * (q.q3 - q.q1) AS lo_f, q.q3 + 1.5 * (q.q3 - q.q1) AS hi_f
  FROM stage_values v JOIN q USING (stage, feature)
)"""

BOXPLOT_STATS_SQL = _BASE + _BOX + """
SELECT q.stage, q.feature, q.non_null, q.q1, q.median, q.q3,
       least(q.q1, min(f.x) FILTER (WHERE f.x >= f.lo_f)) AS whisker_low,
       greatest(q.q3, max(f.x) FILTER (WHERE f.x <= f.hi_f)) AS whisker_high,
       count(*) FILTER (WHERE f.x < f.lo_f OR f.x > f.hi_f) AS fliers
FROM q JOIN fenced f USING (stage, feature)
GROUP BY q.stage, q.feature, q.non_null, q.q1, q.median, q.q3
"""

BOXPLOT_FLIERS_SQL = _BASE + _BOX + """
SELECT stage, feature, PassengerId, x AS value FROM fenced WHERE x < lo_f OR x > hi_f
"""

_READABLE_NAMES = [
    ("PassengerId", "bigint"), ("Survived", "bigint"), ("Pclass", "bigint"), ("Sex", "string"), ("Age", "double"),
    ("SibSp", "bigint"), ("Parch", "bigint"), ("Fare", "double"), ("Embarked", "string"), ("Title", "string"),
    ("Deck", "string"), ("CabinKnown", "bigint"), ("FamilySize", "bigint"), ("IsAlone", "bigint"),
    ("TicketGroupSize", "bigint"), ("FarePerPerson", "double"),
]

READABLE_QUALITY_REPORT_SQL = _BASE + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS "column", '{t}' AS dtype, count(*) AS rows, count({n}) AS non_null_count,
       count(*) - count({n}) AS missing_count,
       round_even((count(*) - count({n})) * 100.0 / count(*) * 100, 0) / 100 AS missing_percent,
       count(DISTINCT {n}) AS unique_values,
       COALESCE(first(CAST({n} AS VARCHAR) ORDER BY PassengerId) FILTER (WHERE {n} IS NOT NULL), '') AS example_value
FROM readable"""
    for n, t in _READABLE_NAMES
)

# The model table's cells are NULL only where its unencoded columns are: one-hot columns are never NULL.
FINAL_CHECKS_SQL = (
    _BASE
    + """,
c AS (
  SELECT 'complete' AS "check",
         (count(*) - count(PassengerId)) + (count(*) - count(Survived)) + (count(*) - count(Age))
         + (count(*) - count(SibSp)) + (count(*) - count(Parch)) + (count(*) - count(Fare))
         + (count(*) - count(CabinKnown)) + (count(*) - count(FamilySize)) + (count(*) - count(IsAlone))
         + (count(*) - count(TicketGroupSize)) + (count(*) - count(FarePerPerson)) AS violations
  FROM readable
  UNION ALL
  SELECT 'unique_id', count(*) FROM (SELECT PassengerId FROM readable GROUP BY PassengerId HAVING count(*) > 1)
)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM c
"""
)

SCALING_HISTOGRAMS_SQL = (
    _BASE
    + """,
v AS (SELECT 'Age' AS feature, Age AS x FROM readable UNION ALL SELECT 'Fare', Fare FROM readable),
r AS (
  SELECT feature,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
         avg(x) AS mu, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd
  FROM v WHERE x IS NOT NULL GROUP BY feature
),
binned AS (
  SELECT v.feature, least(floor(25 * (v.x - r.lo) / (r.hi - r.lo)), 24)::BIGINT AS bin, count(*) AS n
  FROM v JOIN r USING (feature) WHERE v.x IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT r.feature, b.bin, r.lo + b.bin * (r.hi - r.lo) / 25 AS lower_edge,
         r.lo + (b.bin + 1) * (r.hi - r.lo) / 25 AS upper_edge, r.mu, r.sd
  FROM r, (SELECT range::BIGINT AS bin FROM range(25)) b
),
before AS (
  SELECT 'before' AS stage, g.feature, g.bin, g.lower_edge, g.upper_edge, COALESCE(b.n, 0) AS passengers, g.mu, g.sd
  FROM grid g LEFT JOIN binned b ON b.feature = g.feature AND b.bin = g.bin
)
SELECT stage, feature, bin, lower_edge, upper_edge, passengers FROM before
UNION ALL
SELECT 'after', feature, bin, (lower_edge - mu) / sd, (upper_edge - mu) / sd, passengers FROM before
"""
)

# Statement per job name.
MONTHLY_FEATURE_DRIFT_SQL = """
WITH dated AS (
  SELECT DISTINCT LoadedAt, PassengerId, Pclass::VARCHAR AS Pclass, Sex, Embarked, Name, COALESCE(NULLIF(substr(Cabin, 1, 1), ''), 'Unknown') AS Deck,
         CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age, CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS Fare
  FROM manifest
),
dist AS (SELECT *, CASE WHEN LoadedAt >= '2026-04-01' THEN date_trunc('month', LoadedAt)::DATE END AS month FROM dated),""" + _TITLED + """,
measures AS (
  SELECT month, 'Age' AS feature, Age AS x FROM dist UNION ALL SELECT month, 'Fare', Fare FROM dist
),
ranked AS (
  SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS r, count(*) OVER (PARTITION BY feature) AS n
  FROM measures WHERE month IS NULL AND x IS NOT NULL
),
cuts AS (SELECT feature, k, min(x) AS cut FROM ranked, range(1, 10) t(k) WHERE 10 * r >= k * n GROUP BY feature, k),
cells AS (
  SELECT m.month, m.feature,
         CASE WHEN x IS NULL THEN 'missing' ELSE '=' || (SELECT count(*) FROM cuts c WHERE c.feature = m.feature AND m.x > c.cut) END AS bucket
  FROM measures m
  UNION ALL
  SELECT month, feature, COALESCE('=' || value, 'missing')
  FROM (SELECT month, unnest(['Pclass', 'Sex', 'Embarked', 'Title', 'Deck']) AS feature,
               unnest([Pclass, Sex, Embarked, Title, Deck]) AS value FROM titled2)
),
counts AS (SELECT month, feature, bucket, count(*) AS n FROM cells GROUP BY ALL),
months AS (SELECT month, feature, sum(n) AS rows FROM counts WHERE month IS NOT NULL GROUP BY ALL),
buckets AS (
  SELECT m.month, m.feature, m.rows, b.bucket FROM months m JOIN counts b ON b.feature = m.feature AND (b.month IS NULL OR b.month = m.month)
  GROUP BY ALL
),
shares AS (
  SELECT b.month, b.feature, b.rows, greatest(COALESCE(c.n, 0) / b.rows, 0.0001) AS a,
         greatest(COALESCE(e.n, 0) / (SELECT count(*) FROM dist WHERE month IS NULL), 0.0001) AS e
  FROM buckets b
  LEFT JOIN counts c ON c.month = b.month AND c.feature = b.feature AND c.bucket = b.bucket
  LEFT JOIN counts e ON e.month IS NULL AND e.feature = b.feature AND e.bucket = b.bucket
)
SELECT month, feature, rows::BIGINT AS rows,
       CASE WHEN EXISTS (SELECT 1 FROM dist WHERE month IS NULL) THEN sum((a - e) * ln(a / e)) END AS psi
FROM shares GROUP BY month, feature, rows
"""

AGE_IMPUTATION_BACKTEST_SQL = (
    "WITH " + _DISTINCT + "," + _TITLED + """,
turns AS (
  SELECT Sex, Pclass, Title, Age, k, (PassengerId % 5 + 5) % 5 = k AS hidden,
         CASE WHEN (PassengerId % 5 + 5) % 5 <> k THEN Age END AS rest
  FROM titled2, range(5) t(k)
),
medians AS (SELECT k, Sex, Pclass, Title, median(rest) AS gm FROM turns GROUP BY ALL),
filled AS (
  SELECT t.*, m.gm FROM turns t
  LEFT JOIN medians m ON t.k = m.k AND t.Sex = m.Sex AND t.Pclass = m.Pclass AND t.Title = m.Title
),
overall AS (SELECT k, median(COALESCE(rest, gm)) AS fallback, median(rest) AS plain FROM filled GROUP BY k)
SELECT Sex, Pclass, Title, count(*) AS ages_tested, avg(abs(COALESCE(gm, fallback) - Age)) AS group_error, avg(abs(plain - Age)) AS overall_error
FROM filled JOIN overall USING (k)
WHERE hidden AND Age IS NOT NULL AND COALESCE(gm, fallback) IS NOT NULL
GROUP BY Sex, Pclass, Title
"""
)

PRIOR_SURVIVAL_RATES_SQL = """
WITH dist AS (SELECT DISTINCT * FROM manifest),
counts AS (
  SELECT VoyageId, ArrivedAt, Sex, Pclass, count(Survived) AS n, count(*) FILTER (WHERE Survived = 1) AS s
  FROM dist JOIN voyages USING (VoyageId) GROUP BY ALL
),
prior AS (
  SELECT v.VoyageId, c.Sex, c.Pclass, sum(n)::BIGINT AS n, sum(s)::BIGINT AS s
  FROM voyages v JOIN counts c ON c.VoyageId <> v.VoyageId AND c.ArrivedAt < v.DepartedAt GROUP BY ALL
)
SELECT PassengerId, COALESCE(n, 0) AS prior_passengers, COALESCE(s, 0) AS prior_survivors,
       CASE WHEN n > 0 THEN s / n END AS prior_rate
FROM dist d LEFT JOIN prior p
  ON p.VoyageId = d.VoyageId AND p.Sex IS NOT DISTINCT FROM d.Sex AND p.Pclass IS NOT DISTINCT FROM d.Pclass
"""

STATEMENTS = {
    "monthly_feature_drift": MONTHLY_FEATURE_DRIFT_SQL,
    "age_imputation_backtest": AGE_IMPUTATION_BACKTEST_SQL,
    "prior_survival_rates": PRIOR_SURVIVAL_RATES_SQL,
    "readable_quality_report": READABLE_QUALITY_REPORT_SQL,
    "final_checks": FINAL_CHECKS_SQL,
    "scaling_histograms": SCALING_HISTOGRAMS_SQL,
    "manifest_with_voyage": MANIFEST_WITH_VOYAGE_SQL,
    "late_manifest_rows": LATE_MANIFEST_ROWS_SQL,
    "orphan_voyage_rows": ORPHAN_VOYAGE_ROWS_SQL,
    "voyage_profile": VOYAGE_PROFILE_SQL,
    "value_domain_violations": VALUE_DOMAIN_VIOLATIONS_SQL,
    "invalid_row_quarantine": INVALID_ROW_QUARANTINE_SQL,
    "distinct_manifest_rows": DISTINCT_MANIFEST_ROWS_SQL,
    "csv_redelivered_files": CSV_REDELIVERED_FILES_SQL,
    "boxplot_stats": BOXPLOT_STATS_SQL,
    "boxplot_fliers": BOXPLOT_FLIERS_SQL,
    "ticket_fare_conflicts": TICKET_FARE_CONFLICTS_SQL,
    "survival_by_title": SURVIVAL_BY_TITLE_SQL,
    "title_extraction": TITLE_EXTRACTION_SQL,
    "title_frequency": TITLE_FREQUENCY_SQL,
    "ticket_group_sizes": TICKET_GROUP_SIZES_SQL,
    "age_group_medians": AGE_GROUP_MEDIANS_SQL,
    "age_imputation": AGE_IMPUTATION_SQL,
    "embarked_imputation": EMBARKED_IMPUTATION_SQL,
    "imputation_audit": IMPUTATION_AUDIT_SQL,
    "featured_manifest": FEATURED_MANIFEST_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "outlier_summary": OUTLIER_SUMMARY_SQL,
    "outlier_audit": OUTLIER_AUDIT_SQL,
    "outlier_policy_impact": OUTLIER_POLICY_IMPACT_SQL,
    "readable_table": READABLE_TABLE_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "scaler_parameters": SCALER_PARAMETERS_SQL,
    "fare_quartiles_by_class": FARE_QUARTILES_BY_CLASS_SQL,
    "survival_by_group": SURVIVAL_BY_GROUP_SQL,
    "target_rates": TARGET_RATES_SQL,
    "target_balance": TARGET_BALANCE_SQL,
    "numeric_quantiles": NUMERIC_QUANTILES_SQL,
    "duplicate_summary": DUPLICATE_SUMMARY_SQL,
    "duplicate_passenger_ids": DUPLICATE_PASSENGER_IDS_SQL,
    "manifest_preview": MANIFEST_PREVIEW_SQL,
    "manifest_missing_report": MANIFEST_MISSING_REPORT_SQL,
    "missing_columns": MISSING_COLUMNS_SQL,
    "manifest_quality_report": MANIFEST_QUALITY_REPORT_SQL,
    "embarked_counts_by_port": EMBARKED_COUNTS_BY_PORT_SQL,
    "column_modes": COLUMN_MODES_SQL,
}
