"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a plain, naive statement of one query over the input tables
registered as views under their names: it joins every incident line to its
observation row and then counts, where the Spark plans count per day first.
The tests run both and compare.  Fragments shared by several statements come
first.
"""

from __future__ import annotations

# Condition names in display order.
_CONDS = ("clear", "fog", "rain", "snow", "hail", "thunder", "tornado",
          "visibility_clean", "visibility_moderate", "visibility_low", "visibility_poor",
          "temp_very_cold", "temp_cold", "temp_chilly", "temp_warm", "temp_hot")

# Strictly valid incident date text -> timestamp, else NULL.
STRICT_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:"
             "[0-9]{{2}}\\.[0-9]{{3}}') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') END")


def _ts(c: str) -> str:
    return STRICT_TS.format(c=c)


# Observation rows with NaN-free measures and a date (NULL when invalid).
OBS_BASE = """SELECT *, CASE WHEN isnan(meantemperature) THEN NULL ELSE meantemperature END AS t,
       CASE WHEN isnan(meanvisibility) THEN NULL ELSE meanvisibility END AS v,
       try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS obs_date
FROM observations"""

# The 16 batch conditions as c_<name> columns over OBS_BASE columns.
BATCH_CONDITIONS = """coalesce(NOT (fog OR rain OR snow OR hail OR thunder OR tornado), false) AS c_clear,
  coalesce(fog, false) AS c_fog, coalesce(rain, false) AS c_rain, coalesce(snow, false) AS c_snow,
  coalesce(hail, false) AS c_hail, coalesce(thunder, false) AS c_thunder,
  coalesce(tornado, false) AS c_tornado,
  coalesce(v >= 30, false) AS c_visibility_clean, coalesce(v >= 10 AND v < 30, false) AS c_visibility_moderate,
  coalesce(v >= 2 AND v < 10, false) AS c_visibility_low, coalesce(v < 2, false) AS c_visibility_poor,
  coalesce(t < 32, false) AS c_temp_very_cold, coalesce(t >= 32 AND t < 50, false) AS c_temp_cold,
  coalesce(t >= 50 AND t < 65, false) AS c_temp_chilly, coalesce(t >= 65 AND t < 80, false) AS c_temp_warm,
  coalesce(t >= 80, false) AS c_temp_hot"""

SPEED_CONDITIONS = """coalesce(NOT (fog OR rain OR snow OR hail OR thunder OR tornado), false) AS c_clear,
  coalesce(fog, false) AS c_fog, coalesce(rain, false) AS c_rain, coalesce(snow, false) AS c_snow,
  coalesce(hail, false) AS c_hail, coalesce(thunder, false) AS c_thunder,
  coalesce(tornado, false) AS c_tornado,
  coalesce(v > 30, false) AS c_visibility_clean, coalesce(v > 10 AND v <= 30, false) AS c_visibility_moderate,
  coalesce(v > 2 AND v <= 10, false) AS c_visibility_low, coalesce(v <= 2, false) AS c_visibility_poor,
  coalesce(t < 32, false) AS c_temp_very_cold, coalesce(t >= 32 AND t < 50, false) AS c_temp_cold,
  coalesce(t >= 50 AND t < 65, false) AS c_temp_chilly, coalesce(t >= 65 AND t < 75, false) AS c_temp_warm,
  coalesce(t >= 75, false) AS c_temp_hot"""

# Station rows (main station) with conditions, and incident lines with their day.
S_ROWS = f"""s_rows AS (SELECT CAST(year AS INTEGER) AS year, month, day, obs_date, meantemperature, *
    EXCLUDE (year, month, day, obs_date, meantemperature), {BATCH_CONDITIONS}
  FROM ({OBS_BASE}) WHERE station = '990417')"""
INC_DAYS = f"""inc AS (SELECT *, CAST({_ts('date')} AS DATE) AS d FROM incident_csv)"""
PAIRS = "pairs AS (SELECT s.*, i.primary_type AS i_type, i.location_description AS i_place, i.date AS i_date FROM inc i JOIN s_rows s ON i.d = s.obs_date)"


def _count_filters(prefix: str, suffix: str) -> str:
    return ", ".join(f"count(*) FILTER (WHERE {prefix}c_{c}) AS {c}_{suffix}" for c in _CONDS)


def _long(source: str, keys: str, inc_suffix: str | None, day_suffix: str | None) -> str:
    parts = []
    for c in _CONDS:
        cols = [f"'{c}' AS condition"]
        if inc_suffix:
            cols.append(f"{c}_{inc_suffix} AS incidents")
        if day_suffix:
            cols.append(f"{c}_{day_suffix} AS days")
        parts.append(f"SELECT {keys}, {', '.join(cols)} FROM {source}")
    return " UNION ALL ".join(parts)


_YEARLY_CTES = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT year, {_count_filters('', 'crime')} FROM pairs GROUP BY year),
days AS (SELECT year, {_count_filters('', 'count')} FROM s_rows GROUP BY year),
wide AS (SELECT * FROM crime JOIN days USING (year))"""

YEARLY_VIEW_SQL = f"""{_YEARLY_CTES}
SELECT year, {', '.join(f'{c}_crime' for c in _CONDS)}, {', '.join(f'{c}_count' for c in _CONDS)} FROM wide"""

YEARLY_LONG_SQL = f"""{_YEARLY_CTES}
{_long('wide', 'year', 'crime', 'count')}"""

CONDITION_RATES_LONG_SQL = f"""SELECT *, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate
FROM ({YEARLY_LONG_SQL})"""

RATE_LOOKUP_SQL = f"""SELECT condition, incidents, days, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate
FROM ({YEARLY_LONG_SQL}) WHERE year = 2024"""


def _rate_text(n: str, d: str) -> str:
    h = f"(({n}) * 200 + ({d})) // (2 * ({d}))"
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN ' - ' ELSE "
            f"CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') END")


RATE_REPORT_SQL = f"""{_YEARLY_CTES}
SELECT year, {', '.join(_rate_text(f'{c}_crime', f'{c}_count') + f' AS {c}' for c in _CONDS)} FROM wide"""

EXPOSURE_BY_YEAR_SQL = f"""WITH {S_ROWS}
SELECT year, {_count_filters('', 'count')} FROM s_rows GROUP BY year"""

JOINED_ROW_COUNT_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS} SELECT count(*) AS rows FROM pairs"""

INCIDENTS_PER_DAY_SQL = f"""WITH {INC_DAYS}
SELECT d AS obs_date, count(*) AS incidents FROM inc WHERE d IS NOT NULL GROUP BY d"""

UNMATCHED_INCIDENTS_BY_YEAR_SQL = f"""WITH {S_ROWS}, {INC_DAYS}
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE d NOT IN (SELECT obs_date FROM s_rows WHERE obs_date IS NOT NULL)) AS unmatched
FROM inc WHERE d IS NOT NULL GROUP BY 1"""

_ID_LONG = "CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN try_cast(trim(id) AS BIGINT) END"

LOAD_TYPED_INCIDENTS_SQL = f"""SELECT {_ID_LONG} AS id, date AS crime_date, primary_type, location_description
FROM incident_csv"""

LOAD_COMPLETE_INCIDENTS_SQL = f"""SELECT {_ID_LONG} AS id, date AS crime_date, primary_type, location_description
FROM incident_csv WHERE length(trim(date)) > 0 AND length(trim(primary_type)) > 0"""

PREVIEW_INCIDENTS_SQL = f"""SELECT {_ID_LONG} AS id, date AS crime_date FROM incident_csv
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 5"""

CLASSIFY_OBSERVATIONS_SQL = f"""SELECT year, month, day, station, meantemperature AS mean_temperature,
  meanvisibility AS mean_visibility, meanwindspeed AS mean_windspeed, fog, rain, snow, hail, thunder, tornado,
  {', '.join(f'c_{b} AS {b}' for b in _CONDS[7:])}
FROM (SELECT *, {BATCH_CONDITIONS} FROM ({OBS_BASE}))"""

JOIN_INCIDENTS_TO_WEATHER_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS}
SELECT CAST(year AS SMALLINT) AS year, month, day, i_type AS primary_type, meantemperature AS mean_temperature,
  meanvisibility AS mean_visibility, meanwindspeed AS mean_windspeed, fog, rain, snow, hail, thunder, tornado,
  {', '.join(f'c_{b} AS {b}' for b in _CONDS[7:])} FROM pairs"""

_BAD_DATE = f"({_ts('date')}) IS NULL"
_BAD_ID = f"({_ID_LONG}) IS NULL"
_MISSING_TYPE = "coalesce(length(trim(primary_type)) = 0, true)"

INCIDENT_VALIDATION_SUMMARY_SQL = f"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE id = 'id') AS header_rows, count(*) FILTER (WHERE {_BAD_ID}) AS bad_id,
  count(*) FILTER (WHERE {_BAD_DATE}) AS bad_date, count(*) FILTER (WHERE {_MISSING_TYPE}) AS missing_type
FROM incident_csv GROUP BY source_file"""

QUARANTINE_BAD_INCIDENTS_SQL = f"""SELECT * FROM (SELECT id, date, primary_type, location_description, source_file,
  CASE WHEN id = 'id' THEN 'header' WHEN {_BAD_ID} THEN 'bad_id' WHEN {_BAD_DATE} THEN 'bad_date'
       WHEN {_MISSING_TYPE} THEN 'missing_type' END AS reason FROM incident_csv) WHERE reason IS NOT NULL"""

DUPLICATE_INCIDENT_IDS_SQL = f"""SELECT id, count(*) AS copies,
  count(DISTINCT (date, primary_type, location_description)) AS versions, count(DISTINCT source_file) AS files
FROM (SELECT {_ID_LONG} AS id, date, primary_type, location_description, source_file FROM incident_csv)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

DUPLICATE_STATION_DAYS_SQL = """SELECT station, year, month, day, count(*) AS rows,
  count(DISTINCT (meantemperature, meanvisibility, meanwindspeed, fog, rain, snow, hail, thunder, tornado)) AS distinct_rows
FROM observations GROUP BY station, year, month, day HAVING count(*) > 1"""

STATION_COVERAGE_SQL = f"""SELECT station, min(obs_date) AS first_day, max(obs_date) AS last_day,
  count(DISTINCT obs_date) AS days, count(*) AS rows FROM ({OBS_BASE}) GROUP BY station
HAVING count(obs_date) > 0"""

OBSERVATION_GAPS_SQL = f"""WITH v AS (SELECT DISTINCT station, obs_date FROM ({OBS_BASE}) WHERE obs_date IS NOT NULL),
r AS (SELECT station, min(obs_date) AS lo, max(obs_date) AS hi FROM v GROUP BY station),
y AS (SELECT station, lo, hi, unnest(range(year(lo), year(hi) + 1)) AS year FROM r)
SELECT y.station, CAST(y.year AS INTEGER) AS year,
  CAST(least(hi, make_date(y.year, 12, 31)) - greatest(lo, make_date(y.year, 1, 1)) + 1 AS BIGINT) AS expected_days,
  (SELECT count(*) FROM v WHERE v.station = y.station AND year(v.obs_date) = y.year) AS observed_days,
  CAST(least(hi, make_date(y.year, 12, 31)) - greatest(lo, make_date(y.year, 1, 1)) + 1 AS BIGINT)
   - (SELECT count(*) FROM v WHERE v.station = y.station AND year(v.obs_date) = y.year) AS missing_days
FROM y"""

OBSERVATION_VALIDATION_SUMMARY_SQL = f"""SELECT station, count(*) AS rows,
  count(*) FILTER (WHERE obs_date IS NULL) AS invalid_date,
  count(*) FILTER (WHERE meantemperature IS NULL OR meanvisibility IS NULL OR meanwindspeed IS NULL) AS null_measure,
  count(*) FILTER (WHERE isnan(meantemperature) OR isnan(meanvisibility) OR isnan(meanwindspeed)) AS nan_measure,
  count(*) FILTER (WHERE (NOT isnan(meantemperature) AND meantemperature >= 9999)
     OR (NOT isnan(meanvisibility) AND meanvisibility >= 999)
     OR (NOT isnan(meanwindspeed) AND meanwindspeed >= 999)) AS sentinel,
  count(*) FILTER (WHERE fog IS NULL OR rain IS NULL OR snow IS NULL OR hail IS NULL OR thunder IS NULL
     OR tornado IS NULL) AS null_flag
FROM ({OBS_BASE}) GROUP BY station"""

INCIDENTS_WITHOUT_DAY_SQL = f"""SELECT regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
  count(*) AS rows FROM incident_csv WHERE {_BAD_DATE} GROUP BY 1"""

TYPE_VARIANTS_SQL = """SELECT primary_type AS raw, CASE WHEN length(trim(primary_type)) > 0 THEN upper(trim(primary_type)) END
  AS cleaned, count(*) AS rows FROM incident_csv GROUP BY primary_type"""

_CLEAN_TYPE = "CASE WHEN length(trim(i_type)) > 0 THEN upper(trim(i_type)) END"
_CLEAN_PLACE = "CASE WHEN length(trim(i_place)) > 0 THEN upper(trim(i_place)) END"

MONTHLY_CONDITION_RATES_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT year, month, {_count_filters('', 'crime')} FROM pairs GROUP BY year, month),
dd AS (SELECT year, month, {_count_filters('', 'count')} FROM s_rows GROUP BY year, month),
wide AS (SELECT dd.year, CAST(dd.month AS INTEGER) AS month, {', '.join(f'coalesce({c}_crime, 0) AS {c}_crime, {c}_count' for c in _CONDS)}
  FROM dd LEFT JOIN crime USING (year, month))
SELECT *, incidents / days AS rate FROM ({_long('wide', 'year, month', 'crime', 'count')}) WHERE days > 0"""

WEEKDAY_CONDITION_RATES_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT isodow(obs_date) AS weekday, {_count_filters('', 'crime')} FROM pairs GROUP BY 1),
dd AS (SELECT isodow(obs_date) AS weekday, {_count_filters('', 'count')} FROM s_rows WHERE obs_date IS NOT NULL GROUP BY 1),
wide AS (SELECT CAST(dd.weekday AS INTEGER) AS weekday, {', '.join(f'coalesce({c}_crime, 0) AS {c}_crime, {c}_count' for c in _CONDS)}
  FROM dd LEFT JOIN crime USING (weekday))
SELECT *, incidents / days AS rate FROM ({_long('wide', 'weekday', 'crime', 'count')}) WHERE days > 0"""

RATES_BY_TEMPERATURE_DEGREE_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
dd AS (SELECT CAST(floor(t) AS INTEGER) AS degree, count(*) AS days FROM s_rows WHERE t IS NOT NULL GROUP BY 1),
ii AS (SELECT CAST(floor(t) AS INTEGER) AS degree, count(*) AS incidents FROM pairs WHERE t IS NOT NULL GROUP BY 1)
SELECT degree, coalesce(incidents, 0) AS incidents, days, coalesce(incidents, 0) / days AS rate
FROM dd LEFT JOIN ii USING (degree)"""

INCIDENTS_BY_TYPE_AND_CONDITION_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT year, {_CLEAN_TYPE} AS primary_type, {_count_filters('', 'crime')} FROM pairs GROUP BY 1, 2),
dd AS (SELECT year, {_count_filters('', 'count')} FROM s_rows GROUP BY year),
wide AS (SELECT * FROM crime JOIN dd USING (year))
SELECT *, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate
FROM ({_long('wide', 'year, primary_type', 'crime', 'count')}) WHERE incidents > 0"""

LOCATION_CONDITION_RATES_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT {_CLEAN_PLACE} AS place, {_count_filters('', 'crime')} FROM pairs GROUP BY 1),
dd AS (SELECT {_count_filters('', 'count')} FROM s_rows),
wide AS (SELECT * FROM crime CROSS JOIN dd)
SELECT *, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate
FROM ({_long('wide', 'place', 'crime', 'count')}) WHERE incidents > 0"""

TOP_TYPES_PER_CONDITION_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT {_CLEAN_TYPE} AS primary_type, {_count_filters('', 'crime')} FROM pairs GROUP BY 1),
l AS ({_long('crime', 'primary_type', 'crime', None)})
SELECT condition, CAST(rank AS INTEGER) AS rank, primary_type, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY condition ORDER BY incidents DESC, primary_type ASC) AS rank
  FROM l WHERE primary_type IS NOT NULL AND incidents > 0) WHERE rank <= 5"""

HOURLY_PROFILE_BY_CONDITION_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT CAST(substr(i_date, 12, 2) AS INTEGER) AS hour, {_count_filters('', 'crime')} FROM pairs GROUP BY 1),
l AS ({_long('crime', 'hour', 'crime', None)})
SELECT condition, hour, incidents, incidents / sum(incidents) OVER (PARTITION BY condition) AS share
FROM l WHERE incidents > 0"""

RELATIVE_RISK_BY_CONDITION_SQL = f"""{_YEARLY_CTES},
tot AS (SELECT year, (SELECT count(*) FROM pairs p WHERE p.year = w.year) AS all_incidents,
  (SELECT count(*) FROM s_rows s WHERE s.year = w.year) AS all_days FROM wide w),
l AS ({_long('wide', 'year', 'crime', 'count')})
SELECT l.year, condition, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate,
  all_incidents / all_days AS base_rate,
  CASE WHEN days = 0 THEN NULL ELSE (incidents / days) / (all_incidents / all_days) END AS relative
FROM l JOIN tot USING (year)"""

YEAR_OVER_YEAR_RATE_CHANGE_SQL = f"""WITH r AS ({CONDITION_RATES_LONG_SQL})
SELECT a.year, a.condition, a.rate, b.rate AS prev_rate, a.rate - b.rate AS change
FROM r a JOIN r b ON a.condition = b.condition AND b.year = a.year - 1"""

ROLLING_CONDITION_RATES_30D_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
dates AS (SELECT DISTINCT obs_date FROM s_rows WHERE obs_date IS NOT NULL),
dl AS ({_long('(SELECT obs_date, ' + _count_filters('', 'count') + ' FROM s_rows WHERE obs_date IS NOT NULL GROUP BY obs_date)', 'obs_date', None, 'count')}),
il AS ({_long('(SELECT obs_date, ' + _count_filters('', 'crime') + ' FROM pairs GROUP BY obs_date)', 'obs_date', 'crime', None)})
SELECT *, CASE WHEN days = 0 THEN NULL ELSE incidents / days END AS rate FROM (
SELECT d.obs_date, c.condition,
  coalesce((SELECT sum(incidents) FROM il WHERE il.condition = c.condition AND il.obs_date BETWEEN d.obs_date - 29 AND d.obs_date), 0)::BIGINT AS incidents,
  coalesce((SELECT sum(days) FROM dl WHERE dl.condition = c.condition AND dl.obs_date BETWEEN d.obs_date - 29 AND d.obs_date), 0)::BIGINT AS days
FROM dates d CROSS JOIN (SELECT unnest({list(_CONDS)}) AS condition) c)"""

CONDITION_COOCCURRENCE_SQL = f"""WITH {S_ROWS},
met AS (SELECT year, rid, condition FROM (
  SELECT year, row_number() OVER () AS rid, [{', '.join(f"CASE WHEN c_{c} THEN '{c}' END" for c in _CONDS)}] AS names FROM s_rows),
  unnest(names) AS u(condition) WHERE condition IS NOT NULL)
SELECT a.year, a.condition AS condition_a, b.condition AS condition_b, count(*) AS days
FROM met a JOIN met b ON a.year = b.year AND a.rid = b.rid AND a.condition < b.condition GROUP BY 1, 2, 3"""

MULTI_STATION_EXPOSURE_SQL = f"""WITH w AS (SELECT station, CAST(year AS INTEGER) AS year, {_count_filters('', 'count')}
  FROM (SELECT *, {BATCH_CONDITIONS} FROM ({OBS_BASE})) GROUP BY 1, 2)
SELECT * FROM ({_long('w', 'station, year', None, 'count')}) WHERE days > 0"""

EXPOSURE_BY_YEAR_SPEED_RULES_SQL = f"""WITH w AS (SELECT CAST(year AS INTEGER) AS year, {_count_filters('', 'count')}
  FROM (SELECT *, {SPEED_CONDITIONS} FROM ({OBS_BASE}) WHERE station = '990417') GROUP BY 1)
SELECT * FROM ({_long('w', 'year', None, 'count')}) WHERE days > 0"""

TOP_INCIDENT_DAYS_SQL = f"""WITH {S_ROWS}, {INC_DAYS},
n AS (SELECT s.*, (SELECT count(*) FROM inc WHERE inc.d = s.obs_date) AS incidents FROM s_rows s WHERE obs_date IS NOT NULL)
SELECT obs_date, incidents, meantemperature AS mean_temperature,
  list_filter([{', '.join(f"CASE WHEN c_{c} THEN '{c}' END" for c in _CONDS)}], lambda x: x IS NOT NULL) AS conditions
FROM n ORDER BY incidents DESC, obs_date ASC, meantemperature ASC NULLS LAST LIMIT 20"""


# ---- serving cells -------------------------------------------------------

_COUNTER_NAMES = [f"{c}_crime" for c in _CONDS] + [f"{c}_count" for c in _CONDS]

_DECODE = """CASE WHEN octet_length(value) IN (1, 2, 4) THEN CAST(CAST('0x' || hex(value) AS UBIGINT) AS BIGINT)
  WHEN octet_length(value) >= 8 THEN CAST(CAST(CAST('0x' || left(hex(value), 16) AS UBIGINT) AS HUGEINT)
    - CASE WHEN CAST('0x' || left(hex(value), 16) AS UBIGINT) >= 9223372036854775808 THEN 18446744073709551616
      ELSE 0 END AS BIGINT)
  ELSE error('bad counter length') END"""

_KNOWN_CELLS = ", ".join(f"'crime:{n}'" for n in _COUNTER_NAMES)

DECODED_CELLS = f"""decoded AS (SELECT row_key, cell, {_DECODE} AS counter FROM serving_cells
  WHERE cell IN ({_KNOWN_CELLS}))"""

IMPORT_CELLS_SQL = f"""WITH {DECODED_CELLS}
SELECT k.row_key, {', '.join(f"max(counter) FILTER (WHERE cell = 'crime:{n}') AS {n}" for n in _COUNTER_NAMES)}
FROM (SELECT DISTINCT row_key FROM serving_cells) k LEFT JOIN decoded USING (row_key) GROUP BY k.row_key"""

RATES_FROM_CELLS_SQL = f"""SELECT row_key, {', '.join(_rate_text(f'{c}_crime', f'{c}_count') + f' AS {c}' for c in _CONDS)}
FROM ({IMPORT_CELLS_SQL})"""

_ENCODE = "unhex(lpad(hex(CAST({n} AS BIGINT)), 16, '0'))"

_FRESH_CELLS = " UNION ALL ".join(
    f"SELECT CAST(year AS VARCHAR) AS row_key, 'crime:{n}' AS cell, {_ENCODE.format(n=n)} AS value FROM wide"
    for n in _COUNTER_NAMES)

EXPORT_CELLS_SQL = f"""{_YEARLY_CTES}
{_FRESH_CELLS}"""

PUBLISH_SERVING_CELLS_SQL = f"""{_YEARLY_CTES}, fresh AS ({_FRESH_CELLS})
SELECT * FROM fresh UNION ALL
SELECT row_key, cell, value FROM serving_cells s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = s.row_key AND f.cell = s.cell)"""

REPUBLISH_YEAR_SQL = f"""{_YEARLY_CTES}, fresh AS (SELECT * FROM ({_FRESH_CELLS}) WHERE row_key = '2024')
SELECT * FROM fresh UNION ALL
SELECT row_key, cell, value FROM serving_cells s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = s.row_key AND f.cell = s.cell)"""

SERVING_DRIFT_SQL = f"""{_YEARLY_CTES}, {DECODED_CELLS},
stored AS (SELECT DISTINCT row_key, cell, counter FROM decoded),
rebuilt AS ({" UNION ALL ".join(f"SELECT CAST(year AS VARCHAR) AS row_key, 'crime:{n}' AS cell, {n} AS counter FROM wide" for n in _COUNTER_NAMES)})
SELECT coalesce(s.row_key, r.row_key) AS row_key, coalesce(s.cell, r.cell) AS cell, s.counter AS stored,
  r.counter AS rebuilt
FROM stored s FULL JOIN rebuilt r ON s.row_key = r.row_key AND s.cell = r.cell
WHERE s.counter IS DISTINCT FROM r.counter"""

# ---- topics ------------------------------------------------------------------

# The value when it is valid JSON, else an empty array (DuckDB evaluates JSON
# functions on every row, whatever guards surround them).
_SAFE = "(CASE WHEN json_valid(value) THEN value ELSE '[]' END)"
_OBJ = f"(value IS NOT NULL AND json_valid(value) AND json_type({_SAFE}) = 'OBJECT')"

INCIDENT_ACCEPTED = f"""({_OBJ}
  AND len(list_filter(json_keys(CASE WHEN json_type({_SAFE}) = 'OBJECT' THEN value ELSE '{{}}' END), lambda k: k NOT IN ('id', 'date', 'primaryType', 'locationDescription'))) = 0
  AND coalesce(json_type({_SAFE}, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type({_SAFE}, '$.date'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type({_SAFE}, '$.primaryType'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type({_SAFE}, '$.locationDescription'), 'NULL') IN ('VARCHAR', 'NULL'))"""

REPORT_ACCEPTED = f"""({_OBJ}
  AND len(list_filter(json_keys(CASE WHEN json_type({_SAFE}) = 'OBJECT' THEN value ELSE '{{}}' END), lambda k: k NOT IN ('temperature', 'visibility', 'clear', 'fog', 'rain',
    'snow', 'hail', 'thunder', 'tornado'))) = 0)"""

INCIDENT_REASON = f"""CASE WHEN value IS NULL THEN 'null' WHEN NOT {_OBJ} THEN 'not_json'
  WHEN len(list_filter(json_keys(CASE WHEN json_type({_SAFE}) = 'OBJECT' THEN value ELSE '{{}}' END), lambda k: k NOT IN ('id', 'date', 'primaryType', 'locationDescription'))) > 0
  THEN 'unknown_field' WHEN NOT {INCIDENT_ACCEPTED} THEN 'bad_type' END"""

REPORT_REASON = f"""CASE WHEN value IS NULL THEN 'null' WHEN NOT {_OBJ} THEN 'not_json'
  WHEN NOT {REPORT_ACCEPTED} THEN 'unknown_field' END"""

_NUM = "CASE WHEN json_type(value, '$.{m}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(value, '$.{m}') AS DOUBLE) END"
_FLAG = "coalesce(CASE WHEN json_type(value, '$.{f}') = 'BOOLEAN' THEN CAST(json_extract(value, '$.{f}') AS BOOLEAN) END, false)"
_FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

DECODED_INCIDENTS = f"""inc_m AS (SELECT seq, timezone('UTC', arrived_at) AS arrived_at,
  json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.date') AS crime_date,
  json_extract_string(value, '$.primaryType') AS primary_type,
  json_extract_string(value, '$.locationDescription') AS location_description
  FROM incident_messages WHERE {INCIDENT_ACCEPTED})"""

DECODED_REPORTS = f"""rep_m AS (SELECT station, seq, timezone('UTC', arrived_at) AS arrived_at,
  {_NUM.format(m='temperature')} AS temperature, {_NUM.format(m='visibility')} AS visibility,
  NOT ({' OR '.join(_FLAG.format(f=f) for f in _FLAGS)}) AS clear,
  {', '.join(_FLAG.format(f=f) + f' AS {f}' for f in _FLAGS)}
  FROM report_messages WHERE {REPORT_ACCEPTED})"""

DECODE_INCIDENT_STREAM_SQL = f"WITH {DECODED_INCIDENTS} SELECT * FROM inc_m"
DECODE_REPORT_STREAM_SQL = f"WITH {DECODED_REPORTS} SELECT * FROM rep_m"

LATEST_REPORTS_SQL = f"""WITH {DECODED_REPORTS}
SELECT * FROM rep_m QUALIFY row_number() OVER (PARTITION BY station ORDER BY seq DESC) = 1"""

UPSERT_STREAM_INCIDENTS_SQL = f"""WITH {DECODED_INCIDENTS}
SELECT id, crime_date, primary_type, location_description, seq FROM inc_m WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""

STREAM_REJECTS_SQL = f"""SELECT 'incident' AS stream, seq, timezone('UTC', arrived_at) AS arrived_at, value,
  {INCIDENT_REASON} AS reason FROM incident_messages WHERE reason IS NOT NULL
UNION ALL SELECT 'report', seq, timezone('UTC', arrived_at), value, {REPORT_REASON} AS reason
FROM report_messages WHERE reason IS NOT NULL"""

STREAM_REJECTS_BY_DAY_SQL = f"""SELECT stream, arrival_date, count(*) AS messages, count(reason) AS rejected FROM (
  SELECT 'incident' AS stream, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, {INCIDENT_REASON} AS reason
  FROM incident_messages UNION ALL
  SELECT 'report', CAST(timezone('UTC', arrived_at) AS DATE), {REPORT_REASON} FROM report_messages)
GROUP BY 1, 2"""

_EVENT = f"inc_t AS (SELECT *, {_ts('crime_date')} AS event_time FROM inc_m)"

LATE_INCIDENT_MESSAGES_SQL = f"""WITH {DECODED_INCIDENTS}, {_EVENT},
d AS (SELECT CAST(arrived_at AS DATE) AS arrival_date, epoch_us(arrived_at) - epoch_us(event_time) AS us
  FROM inc_t WHERE event_time IS NOT NULL)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE us > 3600000000) AS late_hour,
  count(*) FILTER (WHERE us > 86400000000) AS late_day, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1"""

REPORT_FRESHNESS_SQL = f"""WITH {DECODED_REPORTS},
g AS (SELECT station, arrived_at, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY station ORDER BY seq) AS us FROM rep_m)
SELECT station, count(*) AS reports, max(arrived_at) AS last_arrived_at,
  CAST(floor(max(us) / 1000000) AS BIGINT) AS max_gap_seconds FROM g GROUP BY station"""

INCIDENT_STREAM_HOURLY_COUNTS_SQL = f"""WITH {DECODED_INCIDENTS}, {_EVENT},
f AS (SELECT id, event_time FROM inc_t WHERE event_time IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS incidents FROM f GROUP BY 1"""

REPORT_HOURLY_SUMMARY_SQL = f"""WITH {DECODED_REPORTS}
SELECT station, date_trunc('hour', arrived_at) AS hour, count(*) AS reports, avg(temperature) AS avg_temperature,
  min(visibility) AS min_visibility, max(visibility) AS max_visibility,
  count(*) FILTER (WHERE rain OR snow OR hail) AS wet FROM rep_m GROUP BY 1, 2"""

STREAM_INCIDENTS_IN_TRAILING_HOUR_SQL = f"""WITH {DECODED_INCIDENTS}, {_EVENT}
SELECT seq, id, crime_date, primary_type FROM inc_t
WHERE event_time BETWEEN TIMESTAMP '2024-09-01 11:00:00' AND TIMESTAMP '2024-09-01 12:00:00'"""

REPORT_MESSAGES_BY_STATION_DAY_SQL = f"""WITH {DECODED_REPORTS}
SELECT station, CAST(arrived_at AS DATE) AS day, count(*) AS reports,
  {', '.join(f'count(*) FILTER (WHERE {f}) AS {f}' for f in ('clear',) + _FLAGS)} FROM rep_m GROUP BY 1, 2"""

_REPORT_COLS = "r.seq AS report_seq, r.temperature, r.visibility, r.clear, r.fog, r.rain, r.snow, r.hail, r.thunder, r.tornado"

ENRICH_ASOF_EVENT_TIME_SQL = f"""WITH {DECODED_INCIDENTS}, {DECODED_REPORTS}, {_EVENT}
SELECT i.seq, i.id, i.event_time, {_REPORT_COLS}
FROM inc_t i LEFT JOIN rep_m r ON r.station = '990417' AND r.arrived_at <= i.event_time
WHERE i.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY r.arrived_at DESC NULLS LAST, r.seq DESC NULLS LAST) = 1"""

ENRICH_ASOF_ARRIVAL_SQL = f"""WITH {DECODED_INCIDENTS}, {DECODED_REPORTS}
SELECT i.seq, i.id, {_REPORT_COLS}
FROM inc_m i LEFT JOIN rep_m r ON r.station = '990417' AND r.seq < i.seq
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY r.seq DESC NULLS LAST) = 1"""

def _report_conditions(rules: str) -> str:
    text = BATCH_CONDITIONS if rules == "batch" else SPEED_CONDITIONS
    return text


STREAM_COUNTS_COMPAT_SQL = f"""WITH {DECODED_INCIDENTS}, {DECODED_REPORTS},
e AS (SELECT i.crime_date, r.* EXCLUDE (seq, station, arrived_at) FROM inc_m i JOIN rep_m r ON r.station = '990417'
  AND r.seq < i.seq QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY r.seq DESC) = 1),
c AS (SELECT CASE WHEN regexp_full_match(split_part(crime_date, '-', 1), '[+-]?[0-9]+')
    THEN try_cast(split_part(crime_date, '-', 1) AS INTEGER) END AS year,
  {_report_conditions('speed')} FROM (SELECT *, temperature AS t, visibility AS v FROM e)),
w AS (SELECT year, {_count_filters('', 'count')} FROM c WHERE year IS NOT NULL GROUP BY year)
SELECT year, condition, days AS incidents, days FROM ({_long('w', 'year', None, 'count')}) WHERE days > 0"""

_CONSISTENT_BODY = """{inc}, {rep}, {event},
dedup AS (SELECT * FROM inc_t WHERE event_time IS NOT NULL AND (id IS NULL OR seq IN
  (SELECT seq FROM inc_m WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1))
  {inc_filter}),
e AS (SELECT i.event_time, r.* EXCLUDE (seq, station, arrived_at) FROM dedup i JOIN rep_m r ON r.station = '990417'
  AND r.arrived_at <= i.event_time
  QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY r.arrived_at DESC, r.seq DESC) = 1),
ci AS (SELECT CAST(year(event_time) AS INTEGER) AS year, {conds} FROM (SELECT *, temperature AS t, visibility AS v FROM e)),
wi AS (SELECT year, {crime} FROM ci GROUP BY year),
il AS ({il}),
cr AS (SELECT CAST(arrived_at AS DATE) AS report_date, {conds} FROM
  (SELECT *, temperature AS t, visibility AS v FROM rep_m WHERE station = '990417' {rep_filter})),
wd AS (SELECT CAST(year(report_date) AS INTEGER) AS year, {days} FROM cr GROUP BY 1),
dl AS ({dl}),
stream AS (SELECT coalesce(il.year, dl.year) AS year, coalesce(il.condition, dl.condition) AS condition,
  coalesce(il.incidents, 0) AS incidents, coalesce(dl.days, 0) AS days
  FROM (SELECT * FROM il WHERE incidents > 0) il FULL JOIN (SELECT * FROM dl WHERE days > 0) dl
  ON il.year = dl.year AND il.condition = dl.condition)"""


def _consistent(since: str | None) -> str:
    return _CONSISTENT_BODY.format(
        inc=DECODED_INCIDENTS, rep=DECODED_REPORTS, event=_EVENT,
        conds=_report_conditions("batch"),
        crime=_count_filters("", "crime"),
        days=", ".join(f"count(DISTINCT report_date) FILTER (WHERE c_{c}) AS {c}_count" for c in _CONDS),
        il=_long("wi", "year", "crime", None), dl=_long("wd", "year", None, "count"),
        inc_filter=f"AND CAST(event_time AS DATE) >= DATE '{since}'" if since else "",
        rep_filter=f"AND CAST(arrived_at AS DATE) >= DATE '{since}'" if since else "")


STREAM_COUNTS_CONSISTENT_SQL = f"WITH {_consistent(None)} SELECT * FROM stream"

SERVING_VIEW_MERGE_SQL = f"""WITH {_consistent('2024-07-01')},
{S_ROWS}, {INC_DAYS}, pairs AS (SELECT s.* FROM inc i JOIN s_rows s ON i.d = s.obs_date WHERE i.d < DATE '2024-07-01'),
crime AS (SELECT year, {_count_filters('', 'crime')} FROM pairs GROUP BY year),
bdays AS (SELECT year, {_count_filters('', 'count')} FROM s_rows WHERE (year, month, day) < (2024, 7, 1) GROUP BY year),
bw AS (SELECT * FROM crime JOIN bdays USING (year)),
bl AS ({_long('bw', 'year', 'crime', 'count')})
SELECT year, condition, CAST(sum(incidents) AS BIGINT) AS incidents, CAST(sum(days) AS BIGINT) AS days
FROM (SELECT * FROM bl UNION ALL SELECT * FROM stream) GROUP BY 1, 2"""

# ---- poll feed and report form -------------------------------------------------------

_RECORDS = """recs AS (SELECT request_id, window_start, window_end, unnest(from_json(body,
  '[{"id":"VARCHAR","date":"VARCHAR","primary_type":"VARCHAR","location_description":"VARCHAR"}]'), recursive := true)
  FROM api_responses WHERE status = 200)"""

POLL_INCIDENT_FEED_SQL = f"""WITH {_RECORDS}
SELECT request_id, id, date AS crime_date, primary_type, location_description,
  to_json(struct_pack(id := id, date := date, primaryType := primary_type,
    locationDescription := location_description))::VARCHAR AS value
FROM recs WHERE {_ts('date')} BETWEEN try_strptime(window_start, '%Y-%m-%dT%H:%M:%S')
  AND try_strptime(window_end, '%Y-%m-%dT%H:%M:%S')"""

FEED_OVERLAP_RECORDS_SQL = f"""WITH {_RECORDS}
SELECT id, count(DISTINCT request_id) AS polls, count(DISTINCT coalesce(date, chr(0))) AS dates
FROM recs WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT request_id) > 1"""

POLL_HEALTH_SQL = """SELECT CAST(left(window_end, 10) AS DATE) AS day, count(*) AS polls,
  count(*) FILTER (WHERE status <> 200) AS failed,
  count(*) FILTER (WHERE status = 200 AND json_array_length(body) = 0) AS empty,
  coalesce(sum(json_array_length(body)) FILTER (WHERE status = 200), 0)::BIGINT AS records
FROM api_responses GROUP BY 1"""

_PLAIN = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN try_cast(trim({c}) AS DOUBLE) END")
_SUB_FLAG = "coalesce(length({f}) > 0, false)"

NORMALIZE_REPORT_SUBMISSIONS_SQL = f"""SELECT submission_id, timezone('UTC', submitted_at) AS submitted_at,
  {_PLAIN.format(c='temperature')} AS temperature, {_PLAIN.format(c='visibility')} AS visibility,
  NOT ({' OR '.join(_SUB_FLAG.format(f=f) for f in _FLAGS)}) AS clear,
  {', '.join(_SUB_FLAG.format(f=f) + f' AS {f}' for f in _FLAGS)}
FROM report_submissions"""


def _met(conditions: str) -> str:
    names = ", ".join(f"CASE WHEN c_{c} THEN '{c}' END" for c in _CONDS)
    return f"list_filter([{names}], lambda x: x IS NOT NULL)"


PROFILE_DIFFERENCES_SQL = f"""WITH b AS (SELECT year, month, day, {_met('batch')} AS batch_conditions, rid FROM
  (SELECT *, row_number() OVER () AS rid, {BATCH_CONDITIONS} FROM ({OBS_BASE}) WHERE station = '990417')),
s AS (SELECT {_met('speed')} AS speed_conditions, rid FROM
  (SELECT *, row_number() OVER () AS rid, {SPEED_CONDITIONS} FROM ({OBS_BASE}) WHERE station = '990417'))
SELECT year, month, day, batch_conditions, speed_conditions FROM b JOIN s USING (rid)
WHERE batch_conditions <> speed_conditions"""

PUBLISHED_RATE_LOOKUP_SQL = f"""WITH w AS (SELECT * FROM ({IMPORT_CELLS_SQL}) WHERE row_key = '2024')
SELECT condition, incidents, days, CASE WHEN days <> 0 THEN incidents / days END AS rate
FROM ({_long('w', 'row_key', 'crime', 'count')})"""

STATION_EXPOSURE_OVERLAP_SQL = " UNION ALL ".join(f"""SELECT obs_date, '{c}' AS condition, count(DISTINCT station) AS stations,
  count(DISTINCT station) FILTER (WHERE c_{c}) AS meeting, bool_or(c_{c}) FILTER (WHERE station = '990417') AS chosen_meets
FROM (SELECT obs_date, station, {BATCH_CONDITIONS} FROM ({OBS_BASE})) WHERE obs_date IS NOT NULL GROUP BY obs_date
HAVING meeting > 0 AND meeting < stations""" for c in _CONDS)

HOURLY_RATES_BY_CONDITION_AND_TYPE_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
crime AS (SELECT {_CLEAN_TYPE} AS primary_type, CAST(substr(i_date, 12, 2) AS INTEGER) AS hour, count(*) AS pairs_all,
  {_count_filters('', 'crime')} FROM pairs GROUP BY 1, 2),
dd AS (SELECT count(*) AS rows_all, {_count_filters('', 'count')} FROM s_rows),
wide AS (SELECT * FROM crime CROSS JOIN dd)
SELECT primary_type, condition, hour, incidents, days, incidents / days AS rate,
  (incidents / days) / (pairs_all / rows_all) AS relative
FROM ({_long('wide', 'primary_type, hour, pairs_all, rows_all', 'crime', 'count')}) WHERE incidents > 0"""

SEASON_ADJUSTED_CONDITION_EFFECT_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS}
""" + " UNION ALL ".join(f"""SELECT '{c}' AS condition, sum(a * n / (m + n)) / nullif(sum(b * m / (m + n)), 0) AS adjusted,
  (sum(a) / nullif(sum(m), 0)) / nullif(sum(b) / nullif(sum(n), 0), 0) AS crude, count(*) FILTER (WHERE m > 0 AND n > 0) AS months
FROM (SELECT year, month, count(*) FILTER (WHERE c_{c}) AS m, count(*) FILTER (WHERE NOT c_{c}) AS n
      FROM s_rows WHERE obs_date IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT year, month, count(*) FILTER (WHERE c_{c}) AS a0, count(*) FILTER (WHERE NOT c_{c}) AS b0
           FROM pairs GROUP BY ALL) USING (year, month), LATERAL (SELECT coalesce(a0, 0) AS a, coalesce(b0, 0) AS b)"""
    for c in _CONDS)

STREAMED_COUNTS_VS_BATCH_SQL = f"""WITH {_consistent('2024-07-01')},
{S_ROWS}, {INC_DAYS}, pairs AS (SELECT s.* FROM inc i JOIN s_rows s ON i.d = s.obs_date WHERE i.d >= DATE '2024-07-01'),
crime AS (SELECT year, {_count_filters('', 'crime')} FROM pairs GROUP BY year),
bdays AS (SELECT year, {_count_filters('', 'count')} FROM s_rows WHERE (year, month, day) >= (2024, 7, 1) GROUP BY year),
bw AS (SELECT * FROM bdays LEFT JOIN crime USING (year)),
bl AS ({_long('bw', 'year', 'crime', 'count')}),
j AS (SELECT year, condition, coalesce(s.incidents, 0) AS si, coalesce(b.incidents, 0) AS bi,
  coalesce(s.days, 0) AS sd, coalesce(b.days, 0) AS bd FROM stream s FULL JOIN bl b USING (year, condition))
SELECT year, condition, si, bi, si - bi, sd, bd, sd - bd, si / nullif(sd, 0) - bi / nullif(bd, 0)
FROM j WHERE si > 0 OR bi > 0 OR sd > 0 OR bd > 0"""

INCREMENT_SERVING_CELLS_SQL = f"""WITH counts AS ({STREAM_COUNTS_COMPAT_SQL}),
more AS (SELECT CAST(year AS VARCHAR) AS row_key, 'crime:' || condition || '_crime' AS cell, incidents AS n FROM counts
  UNION ALL SELECT CAST(year AS VARCHAR), 'crime:' || condition || '_count', days FROM counts)
SELECT row_key, cell, CASE WHEN n IS NULL THEN value
  ELSE {_ENCODE.format(n=f"CASE WHEN value IS NULL THEN 0 ELSE {_DECODE} END + n")} END AS value
FROM serving_cells FULL JOIN more USING (row_key, cell)"""

_SUBMITTED_REPORTS = f"""rep_m AS (SELECT '990417' AS station, submission_id AS seq, submitted_at AS arrived_at,
  temperature, visibility, {', '.join(_FLAGS)} FROM ({NORMALIZE_REPORT_SUBMISSIONS_SQL}))"""

REBUILD_SPEED_VIEW_SQL = f"""WITH kept AS ({POLL_INCIDENT_FEED_SQL}), {_SUBMITTED_REPORTS},
timed AS (SELECT id, min({_ts('crime_date')}) AS event_time FROM kept WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT NULL, {_ts('crime_date')} FROM kept WHERE id IS NULL),
numbered AS (SELECT *, row_number() OVER () AS n FROM timed),
e AS (SELECT i.event_time, r.* EXCLUDE (seq, station, arrived_at) FROM numbered i JOIN rep_m r ON r.arrived_at <= i.event_time
  QUALIFY row_number() OVER (PARTITION BY i.n ORDER BY r.arrived_at DESC, r.seq DESC) = 1),
ci AS (SELECT CAST(year(event_time) AS INTEGER) AS year, {BATCH_CONDITIONS} FROM (SELECT *, temperature AS t, visibility AS v FROM e)),
cr AS (SELECT CAST(arrived_at AS DATE) AS day, {BATCH_CONDITIONS} FROM (SELECT *, temperature AS t, visibility AS v FROM rep_m)),
wi AS (SELECT year, {_count_filters('', 'crime')} FROM ci GROUP BY year),
wd AS (SELECT CAST(year(day) AS INTEGER) AS year, {', '.join(f'count(DISTINCT day) FILTER (WHERE c_{c}) AS {c}_count' for c in _CONDS)}
  FROM cr GROUP BY 1)
SELECT year, condition, coalesce(i.incidents, 0) AS incidents, coalesce(d.days, 0) AS days
FROM ({_long('wi', 'year', 'crime', None)}) i FULL JOIN ({_long('wd', 'year', None, 'count')}) d USING (year, condition)
WHERE coalesce(i.incidents, 0) > 0 OR coalesce(d.days, 0) > 0"""

POLL_INCIDENTS_BY_PUBLICATION_SQL = f"""SELECT version_id, date_trunc('hour', moment) AS poll_start,
  CAST(to_json({{'id': id, 'date': date, 'primaryType': primary_type, 'locationDescription': location_description}}) AS VARCHAR) AS value,
  NOT coalesce({_ts('date')} BETWEEN date_trunc('hour', moment) AND date_trunc('hour', moment) + INTERVAL 1 HOUR, false) AS missed_by_date
FROM (SELECT *, timezone('UTC', updated_at) AS moment FROM incident_updates)"""

_VALID_PLACE = "abs({t}.latitude) <= 90 AND abs({t}.longitude) <= 180 AND NOT isnan({t}.latitude) AND NOT isnan({t}.longitude)"

# Great-circle distance in radians, rounded to about six micrometres.
_DISTANCE = """round(2 * asin(sqrt(least(1, pow(sin(radians(i.latitude - s.latitude) / 2), 2)
  + cos(radians(i.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(i.longitude - s.longitude) / 2), 2)))), 12)"""

RATES_BY_NEAREST_STATION_SQL = f"""WITH last AS (SELECT * FROM incident_updates WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, version_id DESC) = 1),
placed AS (SELECT i.version_id, CAST({_ts('date')} AS DATE) AS d, s.station FROM last i
  JOIN (SELECT * FROM stations WHERE station IN (SELECT station FROM observations)) s ON {_VALID_PLACE.format(t='s')}
  WHERE {_VALID_PLACE.format(t='i')}
  QUALIFY row_number() OVER (PARTITION BY i.version_id ORDER BY {_DISTANCE}, s.station) = 1),
o AS (SELECT station, CAST(year AS INTEGER) AS year, obs_date, {BATCH_CONDITIONS} FROM ({OBS_BASE})),
crime AS (SELECT o.station, year, {_count_filters('', 'crime')} FROM placed p JOIN o ON o.station = p.station AND o.obs_date = p.d GROUP BY ALL),
days AS (SELECT station, year, {_count_filters('', 'count')} FROM o GROUP BY ALL),
wide AS (SELECT * FROM crime JOIN days USING (station, year))
SELECT *, incidents / days AS rate FROM ({_long('wide', 'station, year', 'crime', 'count')}) WHERE incidents > 0"""

AUDIT_BATCH_STAGES_SQL = f"""WITH {S_ROWS}, {INC_DAYS},
i AS (SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incidents,
  count(*) FILTER (WHERE d IS NULL OR d NOT IN (SELECT obs_date FROM s_rows WHERE obs_date IS NOT NULL)) AS unmatched FROM inc GROUP BY 1),
o AS (SELECT year, count(*) AS observed FROM s_rows GROUP BY 1),
p AS (SELECT s.year, count(*) AS joined FROM inc JOIN s_rows s ON inc.d = s.obs_date GROUP BY 1)
SELECT coalesce(i.year, o.year) AS year, coalesce(incidents, 0) AS incidents, coalesce(observed, 0) AS observed,
  coalesce(joined, 0) AS joined, coalesce(unmatched, 0) AS unmatched, coalesce(joined, 0) > 0 AS in_view
FROM i FULL JOIN o ON i.year = o.year LEFT JOIN p ON p.year = coalesce(i.year, o.year)"""

_LABEL = r"nullif(upper(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')), '')"

CORRECT_LIVE_COUNTS_SQL = f"""WITH {S_ROWS},
last AS (SELECT * FROM incident_updates WHERE id IS NULL UNION ALL SELECT * FROM incident_updates WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, version_id DESC) = 1),
v AS (SELECT {_LABEL.format(c='primary_type')} AS primary_type, CAST({_ts('date')} AS DATE) AS d FROM last),
crime AS (SELECT year, v.primary_type, {_count_filters('', 'crime')} FROM v JOIN s_rows ON v.d = obs_date GROUP BY ALL),
days AS (SELECT year, {_count_filters('', 'count')} FROM s_rows GROUP BY ALL),
wide AS (SELECT * FROM crime JOIN days USING (year))
SELECT *, incidents / days AS rate FROM ({_long('wide', 'year, primary_type', 'crime', 'count')}) WHERE incidents > 0"""

NOWCAST_RECENT_INCIDENTS_SQL = f"""WITH u AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS seen FROM incident_updates),
first AS (SELECT * FROM u WHERE id IS NULL UNION ALL SELECT * FROM u WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, version_id) = 1),
r AS (SELECT CAST({_ts('date')} AS DATE) AS d, seen - CAST({_ts('date')} AS DATE) AS delay FROM first),
k AS (SELECT unnest(range(30)) AS k),
f AS (SELECT k, count(*) FILTER (WHERE delay <= k + 1) / nullif(count(*) FILTER (WHERE delay <= k), 0) AS f FROM k JOIN r
  ON d >= (SELECT min(seen) FROM u) AND d <= DATE '2024-12-01' - CAST(k AS INTEGER) - 1 AND delay BETWEEN 0 AND 30 GROUP BY k),
days AS (SELECT DATE '2024-12-01' - CAST(k AS INTEGER) AS d, k AS age FROM k),
c AS (SELECT days.d, age, count(delay) FILTER (WHERE delay <= age) AS published, count(delay) AS eventual
  FROM days LEFT JOIN r ON r.d = days.d AND delay BETWEEN 0 AND 30 GROUP BY ALL)
SELECT d AS incident_date, published, published * (SELECT CASE WHEN count(f) = 30 - age THEN product(f) END FROM f WHERE k >= age) AS expected,
  eventual FROM c"""

RATE_INFLUENCE_BY_DAY_SQL = f"""WITH {S_ROWS}, {INC_DAYS}, {PAIRS},
o AS ({' UNION ALL '.join(f"SELECT year, obs_date, '{c}' AS condition FROM s_rows WHERE c_{c}" for c in _CONDS)}),
p AS ({' UNION ALL '.join(f"SELECT year, obs_date, '{c}' AS condition FROM pairs WHERE c_{c}" for c in _CONDS)}),
od AS (SELECT year, condition, obs_date, count(*) AS d FROM o GROUP BY ALL),
pd AS (SELECT year, condition, obs_date, count(*) AS i FROM p GROUP BY ALL),
t AS (SELECT year, condition, sum(d) AS days, coalesce(sum(i), 0) AS incidents FROM od LEFT JOIN pd USING (year, condition, obs_date) GROUP BY ALL),
x AS (SELECT year, condition, obs_date, (incidents - coalesce(i, 0)) / (days - d) AS rate_without,
    abs(days * coalesce(i, 0) - incidents * d) / (days - d) AS change
  FROM od LEFT JOIN pd USING (year, condition, obs_date) JOIN t USING (year, condition) WHERE days > d AND obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, condition ORDER BY round(change, 9) DESC, obs_date) = 1)
SELECT year, condition, CAST(incidents AS BIGINT) AS incidents, CAST(days AS BIGINT) AS days, incidents / days AS rate, obs_date AS top_date, rate_without
FROM t LEFT JOIN x USING (year, condition) WHERE year IN (SELECT year FROM pairs)"""

RATES_BY_SPELL_DAY_SQL = f"""WITH RECURSIVE {S_ROWS}, {INC_DAYS},
n AS (SELECT d, count(*) AS n FROM inc WHERE d IS NOT NULL GROUP BY d),
o AS (SELECT DISTINCT obs_date AS d FROM s_rows WHERE obs_date IS NOT NULL),
u AS (SELECT date_trunc('month', o.d) AS month, avg(coalesce(n, 0)) AS usual FROM o LEFT JOIN n USING (d) GROUP BY 1),
met AS ({' UNION '.join(f"SELECT obs_date AS d, '{c}' AS condition FROM s_rows WHERE c_{c} AND obs_date IS NOT NULL" for c in _CONDS)}),
spell AS (SELECT condition, d, 1 AS spell_day FROM met m
    WHERE NOT EXISTS (SELECT 1 FROM met b WHERE b.condition = m.condition AND b.d = m.d - 1)
  UNION ALL SELECT m.condition, m.d, spell_day + 1 FROM spell s JOIN met m ON m.condition = s.condition AND m.d = s.d + 1)
SELECT condition, spell_day, count(*) AS days, CAST(sum(coalesce(n, 0)) AS BIGINT) AS incidents, sum(coalesce(n, 0)) / count(*) AS rate,
  sum(coalesce(n, 0)) / nullif(sum(usual), 0) AS relative
FROM spell LEFT JOIN n USING (d) JOIN u ON u.month = date_trunc('month', spell.d) GROUP BY 1, 2"""

_VALID_MEASURES = {"temperature": 9999, "visibility": 999, "windspeed": 999}


def _filled(name: str, source: str, value: str) -> str:
    return (f"{name} AS (SELECT obs_date, station AS {name}_station, {value} FROM {source} JOIN near USING (station) "
            f"QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY km, station) = 1)")


FILL_MISSING_WEATHER_SQL = f"""WITH o AS (SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS obs_date FROM observations),
near AS (SELECT '990417' AS station, -1.0 AS km UNION ALL
  SELECT s.station, round(6371 * {_DISTANCE}, 6) AS km FROM stations i JOIN stations s ON i.station = '990417' AND s.station <> '990417'
  WHERE {_VALID_PLACE.format(t='i')} AND {_VALID_PLACE.format(t='s')} AND km <= 100),
{', '.join(f"""{m}_by AS (SELECT station, obs_date, avg(v) AS mean_{m} FROM (SELECT DISTINCT station, obs_date, mean{m} AS v FROM o
  WHERE isfinite(mean{m}) AND mean{m} < {top}) GROUP BY ALL), {_filled(m, f'{m}_by', f'mean_{m}')}""" for m, top in _VALID_MEASURES.items())},
flags_by AS (SELECT station, obs_date, {', '.join(f'bool_or({f}) AS {f}' for f in _FLAGS)} FROM o
  WHERE {' AND '.join(f'{f} IS NOT NULL' for f in _FLAGS)} GROUP BY ALL), {_filled('flags', 'flags_by', ', '.join(_FLAGS))},
dates AS (SELECT CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date FROM o WHERE station = '990417')
SELECT obs_date, {', '.join(f'mean_{m}, {m}_station' for m in _VALID_MEASURES)}, {', '.join(_FLAGS)}, flags_station FROM dates
{' '.join(f'LEFT JOIN {m} USING (obs_date)' for m in (*_VALID_MEASURES, 'flags'))}"""

ALL_NAMES = {
    "correct_live_counts": "CORRECT_LIVE_COUNTS_SQL",
    "nowcast_recent_incidents": "NOWCAST_RECENT_INCIDENTS_SQL",
    "rate_influence_by_day": "RATE_INFLUENCE_BY_DAY_SQL",
    "rates_by_spell_day": "RATES_BY_SPELL_DAY_SQL",
    "fill_missing_weather": "FILL_MISSING_WEATHER_SQL",
    "rebuild_speed_view": "REBUILD_SPEED_VIEW_SQL",
    "poll_incidents_by_publication": "POLL_INCIDENTS_BY_PUBLICATION_SQL",
    "rates_by_nearest_station": "RATES_BY_NEAREST_STATION_SQL",
    "audit_batch_stages": "AUDIT_BATCH_STAGES_SQL",
    "station_exposure_overlap": "STATION_EXPOSURE_OVERLAP_SQL",
    "hourly_rates_by_condition_and_type": "HOURLY_RATES_BY_CONDITION_AND_TYPE_SQL",
    "season_adjusted_condition_effect": "SEASON_ADJUSTED_CONDITION_EFFECT_SQL",
    "streamed_counts_vs_batch": "STREAMED_COUNTS_VS_BATCH_SQL",
    "profile_differences": "PROFILE_DIFFERENCES_SQL",
    "yearly_view": "YEARLY_VIEW_SQL",
    "rebuild_batch_view": "YEARLY_LONG_SQL",
    "condition_rates_long": "CONDITION_RATES_LONG_SQL",
    "rate_lookup": "RATE_LOOKUP_SQL",
    "rate_report": "RATE_REPORT_SQL",
    "exposure_by_year": "EXPOSURE_BY_YEAR_SQL",
    "joined_row_count": "JOINED_ROW_COUNT_SQL",
    "incidents_per_day": "INCIDENTS_PER_DAY_SQL",
    "unmatched_incidents_by_year": "UNMATCHED_INCIDENTS_BY_YEAR_SQL",
    "load_typed_incidents": "LOAD_TYPED_INCIDENTS_SQL",
    "load_complete_incidents": "LOAD_COMPLETE_INCIDENTS_SQL",
    "preview_incidents": "PREVIEW_INCIDENTS_SQL",
    "classify_observations": "CLASSIFY_OBSERVATIONS_SQL",
    "join_incidents_to_weather": "JOIN_INCIDENTS_TO_WEATHER_SQL",
    "incident_validation_summary": "INCIDENT_VALIDATION_SUMMARY_SQL",
    "quarantine_bad_incidents": "QUARANTINE_BAD_INCIDENTS_SQL",
    "duplicate_incident_ids": "DUPLICATE_INCIDENT_IDS_SQL",
    "duplicate_station_days": "DUPLICATE_STATION_DAYS_SQL",
    "station_coverage": "STATION_COVERAGE_SQL",
    "observation_gaps": "OBSERVATION_GAPS_SQL",
    "observation_validation_summary": "OBSERVATION_VALIDATION_SUMMARY_SQL",
    "incidents_without_day": "INCIDENTS_WITHOUT_DAY_SQL",
    "type_variants": "TYPE_VARIANTS_SQL",
    "monthly_condition_rates": "MONTHLY_CONDITION_RATES_SQL",
    "weekday_condition_rates": "WEEKDAY_CONDITION_RATES_SQL",
    "rates_by_temperature_degree": "RATES_BY_TEMPERATURE_DEGREE_SQL",
    "incidents_by_type_and_condition": "INCIDENTS_BY_TYPE_AND_CONDITION_SQL",
    "location_condition_rates": "LOCATION_CONDITION_RATES_SQL",
    "top_types_per_condition": "TOP_TYPES_PER_CONDITION_SQL",
    "hourly_profile_by_condition": "HOURLY_PROFILE_BY_CONDITION_SQL",
    "relative_risk_by_condition": "RELATIVE_RISK_BY_CONDITION_SQL",
    "year_over_year_rate_change": "YEAR_OVER_YEAR_RATE_CHANGE_SQL",
    "rolling_condition_rates_30d": "ROLLING_CONDITION_RATES_30D_SQL",
    "condition_cooccurrence": "CONDITION_COOCCURRENCE_SQL",
    "multi_station_exposure": "MULTI_STATION_EXPOSURE_SQL",
    "exposure_by_year_speed_rules": "EXPOSURE_BY_YEAR_SPEED_RULES_SQL",
    "top_incident_days": "TOP_INCIDENT_DAYS_SQL",
    "decode_incident_stream": "DECODE_INCIDENT_STREAM_SQL",
    "decode_report_stream": "DECODE_REPORT_STREAM_SQL",
    "latest_reports": "LATEST_REPORTS_SQL",
    "upsert_stream_incidents": "UPSERT_STREAM_INCIDENTS_SQL",
    "stream_rejects": "STREAM_REJECTS_SQL",
    "stream_rejects_by_day": "STREAM_REJECTS_BY_DAY_SQL",
    "late_incident_messages": "LATE_INCIDENT_MESSAGES_SQL",
    "report_freshness": "REPORT_FRESHNESS_SQL",
    "incident_stream_hourly_counts": "INCIDENT_STREAM_HOURLY_COUNTS_SQL",
    "report_hourly_summary": "REPORT_HOURLY_SUMMARY_SQL",
    "stream_incidents_in_trailing_hour": "STREAM_INCIDENTS_IN_TRAILING_HOUR_SQL",
    "report_messages_by_station_day": "REPORT_MESSAGES_BY_STATION_DAY_SQL",
    "enrich_asof_event_time": "ENRICH_ASOF_EVENT_TIME_SQL",
    "enrich_asof_arrival": "ENRICH_ASOF_ARRIVAL_SQL",
    "stream_counts_compat": "STREAM_COUNTS_COMPAT_SQL",
    "stream_counts_consistent": "STREAM_COUNTS_CONSISTENT_SQL",
    "serving_view_merge": "SERVING_VIEW_MERGE_SQL",
    "poll_incident_feed": "POLL_INCIDENT_FEED_SQL",
    "feed_overlap_records": "FEED_OVERLAP_RECORDS_SQL",
    "poll_health": "POLL_HEALTH_SQL",
    "normalize_report_submissions": "NORMALIZE_REPORT_SUBMISSIONS_SQL",
}

ALL = {name: globals()[const] for name, const in ALL_NAMES.items()}
