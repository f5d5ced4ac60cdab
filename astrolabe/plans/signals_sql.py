"""Reference SQL (DuckDB dialect) for the signal-search jobs, over tables named as views.

Each constant states, by brute force, what the job of the same name returns: the
latest version of every blip, an all-pairs tolerance self-join of source keys, and
plain aggregates over it. They serve as independent checks of the Spark plans on
small tables; the self-join is quadratic and not meant for large ones.
"""

_SIGNALS = """
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY blip_id
        ORDER BY logged_at DESC, freq DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST,
                 t DESC NULLS LAST, scan_id DESC NULLS LAST) AS rn
    FROM blips
), signals AS (
    SELECT blip_id, scan_id, ra, dec, t, freq, logged_at FROM versions WHERE rn = 1
), matchable AS (
    SELECT * FROM signals
    WHERE coalesce(isfinite(ra), false) AND coalesce(isfinite(dec), false) AND coalesce(isfinite(freq), false)
), keys AS (
    SELECT ra, dec, freq, count(*) AS n_signals, min(t) AS first_t, max(t) AS last_t
    FROM matchable GROUP BY ra, dec, freq
), pairs AS (
    SELECT a.ra AS ra_l, a.dec AS dec_l, a.freq AS freq_l, b.ra AS ra_r, b.dec AS dec_r, b.freq AS freq_r,
           a.n_signals AS n_left, b.n_signals AS n_right, b.first_t AS first_t_r, b.last_t AS last_t_r
    FROM keys a JOIN keys b
      ON abs(a.ra - b.ra) < 0.2::DOUBLE AND abs(a.dec - b.dec) < 0.2::DOUBLE AND abs(a.freq - b.freq) < 0.2::DOUBLE
), stats AS (
    SELECT ra_l AS ra, dec_l AS dec, freq_l AS freq, max(n_left) AS n_signals,
           CAST(max(n_left) * sum(n_right) AS BIGINT) AS blip_count, CAST(sum(n_right) AS BIGINT) AS match_count,
           min(first_t_r) AS first_t, max(last_t_r) AS last_t, max(last_t_r) - min(first_t_r) AS time_span
    FROM pairs GROUP BY ra_l, dec_l, freq_l
), key_times AS (
    SELECT ra, dec, freq, t, count(*) AS copies FROM matchable GROUP BY ra, dec, freq, t
)
"""

BLIP_DEDUP = "SELECT DISTINCT blip_id, scan_id, ra, dec, t, freq, logged_at FROM blips"

BLIP_UPSERT = _SIGNALS + "SELECT * FROM signals"

TOLERANCE_PAIRS = _SIGNALS + """
SELECT ra_l, dec_l, freq_l, ra_r, dec_r, freq_r, n_left, n_right FROM pairs
"""

SOURCE_BLIP_COUNTS = _SIGNALS + "SELECT ra, dec, freq, n_signals, blip_count FROM stats"

SOURCE_TIME_SPAN = _SIGNALS + "SELECT ra, dec, freq, first_t, last_t, time_span FROM stats"

STRONGEST_SOURCE = _SIGNALS + """
SELECT ra, dec, freq, blip_count, first_t, last_t, time_span
FROM stats ORDER BY blip_count DESC, ra, dec, freq LIMIT 1
"""

TOP_SOURCES = _SIGNALS + """
SELECT CAST(row_number() OVER (ORDER BY blip_count DESC, ra, dec, freq) AS INTEGER) AS rank,
       ra, dec, freq, blip_count, first_t, last_t, time_span
FROM stats ORDER BY blip_count DESC, ra, dec, freq LIMIT 10
"""

STRONGEST_SOURCE_DISTINCT_KEYS = _SIGNALS + """
SELECT ra, dec, freq, match_count, first_t, last_t, time_span
FROM stats ORDER BY match_count DESC, ra, dec, freq LIMIT 1
"""

NEIGHBOR_TIMES = _SIGNALS + """
SELECT p.ra_l AS ra, p.dec_l AS dec, p.freq_l AS freq, k.t, CAST(sum(p.n_left * k.copies) AS BIGINT) AS pairs
FROM pairs p JOIN key_times k ON k.ra = p.ra_r AND k.dec = p.dec_r AND k.freq = p.freq_r
GROUP BY p.ra_l, p.dec_l, p.freq_l, k.t
"""

SOURCE_BLIP_TIMES = _SIGNALS + """
, top AS (SELECT ra, dec, freq FROM stats ORDER BY blip_count DESC, ra, dec, freq LIMIT 1)
SELECT k.t, CAST(sum(p.n_left * k.copies) AS BIGINT) AS copies
FROM pairs p
JOIN top ON p.ra_l = top.ra AND p.dec_l = top.dec AND p.freq_l = top.freq
JOIN key_times k ON k.ra = p.ra_r AND k.dec = p.dec_r AND k.freq = p.freq_r
GROUP BY k.t
"""

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKEN_CHARS = r"[^ \t\n\v\f\r]+"


def _token_ok(k: int) -> str:
    tok = f"toks[{k}]"
    return f"(regexp_full_match({tok}, '{_NUMBER}') AND coalesce(isfinite(TRY_CAST({tok} AS DOUBLE)), false))"


_LINES = f"""
WITH tokenised AS (
    SELECT *, regexp_extract_all(line, '{_TOKEN_CHARS}') AS toks FROM blip_lines
), classified AS (
    SELECT *, CAST(len(toks) AS INTEGER) AS n_tokens,
        CASE WHEN len(toks) = 0 THEN 'blank'
             WHEN len(toks) <> 4 THEN 'field_count'
             WHEN NOT ({_token_ok(1)} AND {_token_ok(2)} AND {_token_ok(3)} AND {_token_ok(4)}) THEN 'bad_number'
        END AS reason
    FROM tokenised
)
"""

INVALID_BLIP_LINES = _LINES + """
SELECT DISTINCT file_name, line_no, line, n_tokens, reason FROM classified WHERE reason IS NOT NULL
"""

BLIP_INGEST = _LINES + """
SELECT DISTINCT file_name, line_no, CAST(toks[1] AS DOUBLE) AS ra, CAST(toks[2] AS DOUBLE) AS dec,
       CAST(toks[3] AS DOUBLE) AS t, CAST(toks[4] AS DOUBLE) AS freq
FROM classified WHERE reason IS NULL
"""

PULSAR_SEARCH = _LINES + """
, signals AS (
    SELECT DISTINCT file_name, line_no, CAST(toks[1] AS DOUBLE) AS ra, CAST(toks[2] AS DOUBLE) AS dec,
           CAST(toks[3] AS DOUBLE) AS t, CAST(toks[4] AS DOUBLE) AS freq
    FROM classified WHERE reason IS NULL
), keys AS (
    SELECT ra, dec, freq, count(*) AS n_signals, min(t) AS first_t, max(t) AS last_t FROM signals GROUP BY ra, dec, freq
), stats AS (
    SELECT a.ra, a.dec, a.freq, CAST(max(a.n_signals) * sum(b.n_signals) AS BIGINT) AS blip_count,
           min(b.first_t) AS first_t, max(b.last_t) AS last_t
    FROM keys a JOIN keys b
      ON abs(a.ra - b.ra) < 0.2::DOUBLE AND abs(a.dec - b.dec) < 0.2::DOUBLE AND abs(a.freq - b.freq) < 0.2::DOUBLE
    GROUP BY a.ra, a.dec, a.freq
)
SELECT ra, dec, freq, blip_count, first_t, last_t, last_t - first_t AS time_span
FROM stats ORDER BY blip_count DESC, ra, dec, freq LIMIT 1
"""

ARCHIVE_CROSSMATCH = _SIGNALS + _LINES.replace("WITH", ",", 1) + """
, archive AS (
    SELECT DISTINCT file_name, line_no, CAST(toks[1] AS DOUBLE) AS ra, CAST(toks[2] AS DOUBLE) AS dec,
           CAST(toks[3] AS DOUBLE) AS t, CAST(toks[4] AS DOUBLE) AS freq
    FROM classified WHERE reason IS NULL
)
SELECT k.ra, k.dec, k.freq, max(k.n_signals) AS n_survey, count(*) AS n_archive, min(a.t) AS first_t, max(a.t) AS last_t
FROM keys k JOIN archive a
  ON abs(k.ra - a.ra) < 0.2::DOUBLE AND abs(k.dec - a.dec) < 0.2::DOUBLE AND abs(k.freq - a.freq) < 0.2::DOUBLE
GROUP BY k.ra, k.dec, k.freq
"""
