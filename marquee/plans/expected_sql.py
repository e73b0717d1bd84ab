"""DuckDB statements stating what each query in ``marquee.plans.queries`` returns.

They run over views named after the input tables (``ratings``, ``movies``,
``tags``, ``csv_lines``) and serve as independent checks of the Spark plans.
Means are rounded half up on the exact mean with
``floor((2 * K * sum + n) / (2 * n)) / K``, which does not depend on how either
engine rounds a double.
"""

from __future__ import annotations

from marquee.plans.queries import DEFAULT_STATS_YEARS


def _mean(k: int, total: str = "sum(CAST(rating AS DOUBLE))", n: str = "count(*)") -> str:
    return f"floor((2 * {k} * {total} + {n}) / (2 * {n})) / {k}"


CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating,
       CASE WHEN ts IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) END AS rating_date,
       CAST(year(CASE WHEN ts IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) END) AS INTEGER) AS rating_year
FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings) AS d
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
"""

_TITLE_PARTS = r"""
       CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
       regexp_replace(title, '[ \t]*\([0-9]{4}\)[ \t]*$', '') AS title_clean
"""

MOVIE_TITLE_PARTS_SQL = f"SELECT movie_id, title, {_TITLE_PARTS} FROM movies"

CHOSEN_MOVIE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
           ORDER BY is_valid DESC, title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
  FROM (
    SELECT *, (title IS NOT NULL AND (release_year IS NULL
              OR release_year BETWEEN 1888 AND 2024)) AS is_valid
    FROM (SELECT movie_id, title, genres, {_TITLE_PARTS} FROM movies WHERE movie_id IS NOT NULL)
  )
) WHERE rn = 1
"""

CLEAN_MOVIES_SQL = f"""
SELECT movie_id, title, genres, release_year, title_clean
FROM ({CHOSEN_MOVIE_ROWS_SQL}) WHERE is_valid
"""

_SILVER = f"clean_ratings AS ({CLEAN_RATINGS_SQL}), clean_movies AS ({CLEAN_MOVIES_SQL})"

RATINGS_BY_GENRE_SQL = f"""
WITH {_SILVER}
SELECT movie_id, user_id, rating, rating_date, rating_year, genres, genre FROM (
  SELECT r.movie_id, r.user_id, r.rating, r.rating_date, r.rating_year, m.genres,
         unnest(string_split(m.genres, '|')) AS genre
  FROM clean_ratings r JOIN clean_movies m USING (movie_id)
  WHERE m.genres IS NOT NULL
) WHERE genre <> '(no genres listed)'
"""

_BY_GENRE = f"by_genre AS ({RATINGS_BY_GENRE_SQL})"


def _stats(min_votes: int) -> str:
    return f"""
SELECT movie_id, count(*) AS n_ratings, {_mean(100)} AS avg_rating
FROM clean_ratings GROUP BY movie_id HAVING count(*) >= {min_votes}
"""


MOVIE_RATING_STATS_SQL = f"WITH {_SILVER} {_stats(20)}"

TOP_MOVIES_SQL = f"""
WITH {_SILVER}, stats AS ({_stats(50)})
SELECT m.title_clean, m.genres, s.n_ratings, s.avg_rating
FROM stats s LEFT JOIN clean_movies m USING (movie_id)
ORDER BY s.avg_rating DESC, s.n_ratings DESC
"""

STREAM_TOP_MOVIES_SQL = f"""
WITH {_SILVER}, stats AS ({_stats(50)})
SELECT s.movie_id, m.title_clean, m.genres, s.n_ratings, s.avg_rating
FROM stats s LEFT JOIN clean_movies m USING (movie_id)
"""

TOP_MOVIES_FIRST_N_SQL = f"""
WITH {_SILVER}, stats AS ({_stats(50)})
SELECT CAST(row_number() OVER (ORDER BY s.avg_rating DESC, s.n_ratings DESC, s.movie_id) AS INTEGER)
         AS position,
       s.movie_id, m.title_clean, m.genres, s.n_ratings, s.avg_rating
FROM stats s LEFT JOIN clean_movies m USING (movie_id)
ORDER BY position LIMIT 10
"""

MOVIE_STATS_ENRICHED_SQL = f"""
WITH {_SILVER}, stats AS ({_stats(1)})
SELECT s.movie_id, s.n_ratings, s.avg_rating, m.title_clean, m.genres, m.release_year
FROM stats s LEFT JOIN clean_movies m USING (movie_id)
"""

RATINGS_WITH_MOVIES_SQL = f"""
WITH {_SILVER}
SELECT r.movie_id, r.user_id, r.rating, r.rating_date, r.rating_year,
       m.title_clean, m.genres, m.release_year
FROM clean_ratings r JOIN clean_movies m USING (movie_id)
"""

GENRE_POPULARITY_SQL = f"""
WITH {_BY_GENRE}
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       {_mean(100)} AS avg_rating
FROM by_genre GROUP BY genre ORDER BY n_ratings DESC, genre
"""

GENRE_POPULARITY_FIRST_N_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, genre) AS INTEGER) AS position,
       genre, n_ratings, n_movies, avg_rating
FROM ({GENRE_POPULARITY_SQL}) ORDER BY position LIMIT 20
"""

GENRE_POPULARITY_BY_YEAR_SQL = f"""
WITH {_BY_GENRE}
SELECT genre, rating_year, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       {_mean(100)} AS avg_rating
FROM by_genre GROUP BY genre, rating_year
"""

GENRE_SUMMARY_SQL = f"""
WITH {_BY_GENRE}
SELECT genre, {_mean(1000)} AS avg_rating, count(*) AS n_ratings
FROM by_genre GROUP BY genre ORDER BY genre
"""

SHARED_GENRE_AGGREGATES_SQL = f"""
WITH {_BY_GENRE}
SELECT genre, avg(CAST(rating AS DOUBLE)) AS avg_rating, count(*) AS n_ratings
FROM by_genre GROUP BY genre
"""

GENRE_EXPANSION_COUNT_SQL = f"WITH {_BY_GENRE} SELECT count(*) AS n_rows FROM by_genre"

FORMAT_ROUNDTRIP_SQL = f"""
SELECT f.format, s.genre, s.avg_rating, s.n_ratings
FROM ({GENRE_SUMMARY_SQL}) s
JOIN (VALUES ('csv'), ('parquet_snappy'), ('parquet_gzip'), ('parquet_zstd')) AS f(format) ON true
"""

FULL_EVALUATION_COUNT_SQL = f"""
SELECT f.format, (SELECT count(*) FROM ({GENRE_SUMMARY_SQL})) AS n_rows
FROM (VALUES ('csv'), ('parquet_snappy'), ('parquet_gzip'), ('parquet_zstd')) AS f(format)
"""

GENRE_COMBINATION_COUNTS_SQL = f"""
WITH {_SILVER}
SELECT m.genres, count(*) AS n_ratings
FROM clean_ratings r JOIN clean_movies m USING (movie_id) GROUP BY m.genres
"""

_RANKED_BY_GENRE = f"""
ranked AS (
  SELECT genre, movie_id, title_clean, avg_rating, n_ratings,
         CAST(rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS INTEGER) AS rank_in_genre
  FROM (
    SELECT s.movie_id, s.n_ratings, s.avg_rating, m.title_clean,
           unnest(string_split(m.genres, '|')) AS genre
    FROM ({_stats(20)}) s JOIN clean_movies m USING (movie_id)
    WHERE m.genres IS NOT NULL
  ) WHERE genre <> '(no genres listed)'
)
"""

MOVIE_RANK_IN_GENRE_SQL = f"""
WITH {_SILVER}, {_RANKED_BY_GENRE}
SELECT genre, movie_id, rank_in_genre, avg_rating, n_ratings FROM ranked
"""

TOP_MOVIES_BY_GENRE_SQL = f"""
WITH {_SILVER}, {_RANKED_BY_GENRE}
SELECT genre, rank_in_genre, title_clean, avg_rating, n_ratings FROM ranked
WHERE rank_in_genre <= 3 ORDER BY genre, rank_in_genre
"""

TOP_BY_GENRE_FIRST_N_SQL = f"""
WITH {_SILVER}, {_RANKED_BY_GENRE}
SELECT CAST(row_number() OVER (ORDER BY genre, rank_in_genre, movie_id) AS INTEGER) AS position,
       genre, rank_in_genre, movie_id, title_clean, avg_rating, n_ratings
FROM ranked WHERE rank_in_genre <= 3 ORDER BY position LIMIT 30
"""

RATINGS_PER_YEAR_SQL = f"""
WITH {_SILVER}
SELECT rating_year, count(*) AS n_ratings, {_mean(100)} AS avg_rating
FROM clean_ratings GROUP BY rating_year ORDER BY rating_year NULLS LAST
"""

_YEARS = ", ".join(str(y) for y in DEFAULT_STATS_YEARS)

MOVIE_STATS_FOR_YEARS_SQL = f"""
WITH {_SILVER}
SELECT movie_id, count(*) AS n_ratings, {_mean(100)} AS avg_rating
FROM clean_ratings WHERE rating_year IN ({_YEARS})
GROUP BY movie_id HAVING count(*) >= 20
"""

TOP_MOVIES_BY_YEAR_SQL = f"""
WITH {_SILVER},
per_year AS (
  SELECT rating_year, movie_id, count(*) AS n_ratings, {_mean(100)} AS avg_rating
  FROM clean_ratings WHERE rating_year IS NOT NULL
  GROUP BY rating_year, movie_id HAVING count(*) >= 20
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY rating_year ORDER BY avg_rating DESC) AS INTEGER)
              AS rank_in_year
  FROM per_year
)
SELECT r.rating_year, r.rank_in_year, r.movie_id, m.title_clean, r.avg_rating, r.n_ratings
FROM ranked r LEFT JOIN clean_movies m USING (movie_id)
WHERE r.rank_in_year <= 3 ORDER BY r.rating_year, r.rank_in_year, r.movie_id
"""

CLEANING_AUDIT_SQL = f"""
WITH {_SILVER}
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS n_raw,
       (SELECT count(*) FROM clean_ratings) AS n_clean,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM clean_ratings) AS n_dropped
UNION ALL
SELECT 'movies', (SELECT count(*) FROM movies), (SELECT count(*) FROM clean_movies),
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM clean_movies)
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'ratings' AS table_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'tags', count(*) FROM tags
"""

DESCRIBE_RAW_RATINGS_SQL = """
SELECT count(rating) AS n, avg(CAST(rating AS DOUBLE)) AS mean,
       stddev_samp(CAST(rating AS DOUBLE)) AS stddev, min(rating) AS min, max(rating) AS max
FROM ratings
"""

RATING_DAYS_SQL = """
SELECT user_id, movie_id, ts,
       CASE WHEN ts IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) END AS rating_date,
       CAST(year(CASE WHEN ts IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) END) AS INTEGER) AS rating_year
FROM ratings
"""

MOVIE_GENRE_TOKENS_SQL = """
SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
"""

DISTINCT_RAW_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

REJECTED_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'missing_field'
            ELSE 'out_of_range' END AS reason
FROM ({DISTINCT_RAW_RATINGS_SQL})
WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL
   OR isnan(rating) OR rating < 0.5 OR rating > 5.0
"""

REJECTED_MOVIE_IDS_SQL = f"""
SELECT movie_id,
       CASE WHEN title IS NULL THEN 'missing_title' ELSE 'year_out_of_range' END AS reason,
       title, release_year
FROM ({CHOSEN_MOVIE_ROWS_SQL}) WHERE NOT is_valid
"""

_LAYERED_COUNTS = f"""
SELECT 'silver_ratings' AS table_name, (SELECT count(*) FROM clean_ratings) AS n_rows
UNION ALL SELECT 'silver_movies', (SELECT count(*) FROM clean_movies)
UNION ALL SELECT 'top_movies', (SELECT count(*) FROM ({_stats(50)}))
UNION ALL SELECT 'genre_stats', (SELECT count(DISTINCT genre) FROM by_genre)
UNION ALL SELECT 'top_by_genre', (SELECT count(*) FROM ranked WHERE rank_in_genre <= 3)
"""

LAYERED_JOB_FROM_TABLES_SQL = f"""
WITH {_SILVER}, {_BY_GENRE}, {_RANKED_BY_GENRE}
{_LAYERED_COUNTS}
UNION ALL SELECT 'bronze_tags', (SELECT count(*) FROM tags)
"""

# Delivered CSV lines: one field (with its opening comma), a quoted field's content,
# integer and decimal field shapes.
_FIELD = r""",("[^"]*(?:""[^"]*)*"?|[^,]*)"""
_QUOTED = r"""^"([^"]*(?:""[^"]*)*)"?$"""
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def _csv_fields(file: str) -> str:
    return f"""
SELECT line_id, file, line_no, len(f) AS n_fields,
       list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
                                   THEN replace(regexp_extract(x, '{_QUOTED}', 1), '""', '"')
                                   WHEN x = '' THEN NULL ELSE x END) AS v
FROM (
  SELECT line_id, file, line_no, regexp_extract_all(',' || body, '{_FIELD}', 1) AS f
  FROM (SELECT line_id, file, line_no, regexp_replace(text, '\\r$', '') AS body FROM csv_lines
        WHERE file = '{file}' AND line_no > 1)
  WHERE body <> ''
)
"""


def _id(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{_INTEGER}') THEN TRY_CAST({v} AS BIGINT) END"


def _rating(v: str) -> str:
    return (
        f"CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS FLOAT) "
        f"WHEN regexp_full_match({v}, '{_DECIMAL}') "
        f"THEN TRY_CAST(replace(replace({v}, ' ', ''), chr(9), '') AS FLOAT) END"
    )


PARSE_RATINGS_CSV_SQL = f"""
SELECT line_id, {_id('v[1]')} AS user_id, {_id('v[2]')} AS movie_id,
       {_rating('v[3]')} AS rating, {_id('v[4]')} AS ts
FROM ({_csv_fields('ratings.csv')})
"""

PARSE_MOVIES_CSV_SQL = f"""
SELECT line_id, {_id('v[1]')} AS movie_id, v[2] AS title, v[3] AS genres
FROM ({_csv_fields('movies.csv')})
"""

PARSE_TAGS_CSV_SQL = f"""
SELECT line_id, {_id('v[1]')} AS user_id, {_id('v[2]')} AS movie_id, v[3] AS tag,
       {_id('v[4]')} AS ts
FROM ({_csv_fields('tags.csv')})
"""


def _bad(v: str, kind: str) -> str:
    conv = _id(v) if kind == "id" else _rating(v)
    bad = f"({v} IS NOT NULL AND {v} <> '' AND ({conv}) IS NULL)"
    if kind == "rating":
        bad = f"({bad} OR coalesce(isnan({conv}), false))"
    return bad


def _rejects(file: str, n: int, kinds: dict[int, str]) -> str:
    bad = " OR ".join(_bad(f"v[{i}]", k) for i, k in kinds.items())
    return f"""
SELECT line_id, file, line_no,
       CASE WHEN n_fields <> {n} THEN 'field_count' WHEN {bad} THEN 'bad_value' END AS reason
FROM ({_csv_fields(file)})
"""


CSV_REJECTS_SQL = f"""
SELECT * FROM (
  {_rejects('ratings.csv', 4, {1: 'id', 2: 'id', 3: 'rating', 4: 'id'})}
  UNION ALL {_rejects('movies.csv', 3, {1: 'id'})}
  UNION ALL {_rejects('tags.csv', 4, {1: 'id', 2: 'id', 4: 'id'})}
) WHERE reason IS NOT NULL
"""


def _from_csv_lines(sql: str) -> str:
    """Rewrite a statement over the raw tables to run over the parsed CSV lines."""
    return f"""
WITH ratings AS (SELECT user_id, movie_id, rating, ts FROM ({PARSE_RATINGS_CSV_SQL})),
     movies AS (SELECT movie_id, title, genres FROM ({PARSE_MOVIES_CSV_SQL})),
     tags AS (SELECT user_id, movie_id, tag, ts FROM ({PARSE_TAGS_CSV_SQL}))
SELECT * FROM ({sql})
"""


LAYERED_RATINGS_JOB_SQL = _from_csv_lines(LAYERED_JOB_FROM_TABLES_SQL)

# Oracles by query name.
_WHITE = r"\t-\r\x{85}\p{Z}"

CLEAN_TAGS_SQL = rf"""
SELECT user_id, movie_id, tag,
       nfc_normalize(lower(trim(regexp_replace(tag, '[{_WHITE}]+', ' ', 'g')))) AS tag_key,
       CASE WHEN ts IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) END AS tag_date
FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags) AS d
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND regexp_matches(tag, '[^{_WHITE}]')
"""

_TAGGED = f"{_SILVER}, clean_tags AS ({CLEAN_TAGS_SQL})"

TAG_POPULARITY_SQL = f"""
WITH {_TAGGED}, uses AS (
  SELECT tag_key, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
  FROM clean_tags GROUP BY tag_key
), rated AS (
  SELECT tag_key, count(*) AS n_ratings, {_mean(100)} AS avg_rating
  FROM (SELECT DISTINCT tag_key, movie_id FROM clean_tags) JOIN clean_ratings USING (movie_id)
  GROUP BY tag_key
)
SELECT tag_key, n_users, n_movies, coalesce(n_ratings, 0) AS n_ratings, avg_rating
FROM uses LEFT JOIN rated USING (tag_key)
"""

TOP_TAGS_BY_MOVIE_SQL = f"""
WITH {_TAGGED}, uses AS (
  SELECT movie_id, tag_key, count(DISTINCT user_id) AS n_users FROM clean_tags GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY movie_id ORDER BY n_users DESC) AS INTEGER) AS rank_in_movie FROM uses
)
SELECT movie_id, title_clean, rank_in_movie, tag_key, n_users
FROM ranked JOIN clean_movies USING (movie_id) WHERE rank_in_movie <= 3
"""

MISSING_MOVIES_SQL = f"""
WITH {_TAGGED}, seen AS (
  SELECT movie_id, 1 AS r, 0 AS t FROM clean_ratings UNION ALL SELECT movie_id, 0, 1 FROM clean_tags
)
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'dropped' ELSE 'unknown' END AS reason,
       CAST(sum(r) AS BIGINT) AS n_ratings, CAST(sum(t) AS BIGINT) AS n_tags
FROM seen WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies) GROUP BY movie_id
"""

USER_PROFILES_SQL = f"""
WITH {_TAGGED}, by_genre AS ({RATINGS_BY_GENRE_SQL}), rated AS (
  SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, {_mean(100)} AS avg_rating,
         min(rating_date) AS first_date, max(rating_date) AS last_date
  FROM clean_ratings GROUP BY user_id
), top AS (
  SELECT user_id, genre AS top_genre FROM (SELECT user_id, genre, count(*) AS n FROM by_genre GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) = 1
), tagged AS (SELECT user_id, count(*) AS n_tags FROM clean_tags GROUP BY user_id)
SELECT user_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_movies, 0) AS n_movies, avg_rating,
       first_date, last_date, top_genre, coalesce(n_tags, 0) AS n_tags
FROM rated FULL JOIN tagged USING (user_id) LEFT JOIN top USING (user_id)
"""

_TIMED = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
"""

RATING_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, ts AS valid_from, lead(ts) OVER held AS valid_to, lag(rating) OVER held AS previous_rating
FROM (SELECT user_id, movie_id, ts, max(rating) AS rating FROM ({_TIMED}) GROUP BY ALL)
WINDOW held AS (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST)
"""

RATING_SESSIONS_SQL = f"""
WITH starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800, true) AS is_start
  FROM ({_TIMED}) WHERE ts IS NOT NULL
), numbered AS (SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM starts)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM numbered GROUP BY user_id, session
"""

RATING_SHIFTS_SQL = f"""
WITH {_SILVER}, days AS (
  SELECT movie_id, rating_date, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS total
  FROM clean_ratings WHERE rating_date IS NOT NULL GROUP BY ALL
), splits AS (
  SELECT b.movie_id, b.rating_date AS change_date,
         sum(a.n) FILTER (a.rating_date < b.rating_date) AS n_before, sum(a.total) FILTER (a.rating_date < b.rating_date) AS t_before,
         sum(a.n) FILTER (a.rating_date >= b.rating_date) AS n_after, sum(a.total) FILTER (a.rating_date >= b.rating_date) AS t_after
  FROM days a JOIN days b USING (movie_id) GROUP BY ALL
), shifts AS (
  SELECT movie_id, change_date, CAST(n_before AS BIGINT) AS n_before, t_before / n_before AS avg_before,
         CAST(n_after AS BIGINT) AS n_after, t_after / n_after AS avg_after,
         abs(t_after / n_after - t_before / n_before) * sqrt(n_before * n_after / (n_before + n_after)) AS shift
  FROM splits WHERE n_before IS NOT NULL AND n_before + n_after >= 50
)
SELECT s.* FROM shifts s JOIN (SELECT movie_id, max(shift) AS most FROM shifts GROUP BY movie_id) USING (movie_id)
WHERE shift > most - 1e-9 QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY change_date) = 1
"""

RATINGS_WITH_LATEST_TAG_SQL = rf"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, t.tag, t.ts AS tagged_at
FROM ({_TIMED}) r LEFT JOIN (SELECT * FROM tags WHERE regexp_matches(tag, '[^{_WHITE}]')) t
  ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.ts <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.movie_id, r.rating, r.ts ORDER BY t.ts DESC NULLS LAST, t.tag DESC) = 1
"""

MATCH_DUPLICATE_MOVIES_SQL = rf"""
WITH {_SILVER}, keyed AS (
  SELECT movie_id, release_year, regexp_replace(
           nfc_normalize(trim(regexp_replace(lower(title_clean), '[{_WHITE}]+', ' ', 'g'))), '^(.*), (the|an|a)$', '\2 \1', 's') AS key,
         (SELECT count(*) FROM clean_ratings r WHERE r.movie_id = m.movie_id) AS n
  FROM clean_movies m
)
SELECT a.movie_id, arg_min(b.movie_id, (-b.n, b.movie_id)) AS main_movie_id, count(*) AS n_ids, CAST(sum(b.n) AS BIGINT) AS n_ratings
FROM keyed a JOIN keyed b ON a.movie_id = b.movie_id OR (a.release_year = b.release_year AND a.key = b.key AND a.key <> '')
GROUP BY a.movie_id
"""

GENRE_TRENDS_SQL = f"""
WITH {_SILVER}, {_BY_GENRE}, rows AS (
  SELECT b.*, CAST(release_year // 10 * 10 AS INTEGER) AS release_decade FROM by_genre b JOIN clean_movies m USING (movie_id)
)
SELECT genre, release_decade, rating_year, grouping(release_decade) = 1 AS all_decades, grouping(rating_year) = 1 AS all_years,
       count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, {_mean(100)} AS avg_rating
FROM rows GROUP BY GROUPING SETS ((genre, release_decade, rating_year), (genre, release_decade), (genre, rating_year), (genre))
"""

STREAM_TRENDING_MOVIES_SQL = f"""
WITH {_SILVER}, spans AS (
  SELECT CAST(rating_date + CAST(i AS INTEGER) AS DATE) AS span_end, movie_id, count(*) AS n_ratings
  FROM clean_ratings, range(7) AS days(i) WHERE rating_date IS NOT NULL GROUP BY ALL
), ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY span_end ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank FROM spans)
SELECT span_end, rank, movie_id, title_clean, n_ratings FROM ranked LEFT JOIN clean_movies USING (movie_id) WHERE rank <= 10
"""

ORACLES = {
    "clean_tags": CLEAN_TAGS_SQL,
    "tag_popularity": TAG_POPULARITY_SQL,
    "top_tags_by_movie": TOP_TAGS_BY_MOVIE_SQL,
    "missing_movies": MISSING_MOVIES_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "clean_movies": CLEAN_MOVIES_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "movie_rating_stats": MOVIE_RATING_STATS_SQL,
    "top_movies": TOP_MOVIES_SQL,
    "ratings_by_genre": RATINGS_BY_GENRE_SQL,
    "genre_popularity": GENRE_POPULARITY_SQL,
    "top_movies_by_genre": TOP_MOVIES_BY_GENRE_SQL,
    "genre_combination_counts": GENRE_COMBINATION_COUNTS_SQL,
    "genre_summary": GENRE_SUMMARY_SQL,
    "genre_expansion_count": GENRE_EXPANSION_COUNT_SQL,
    "top_movies_first_n": TOP_MOVIES_FIRST_N_SQL,
    "genre_popularity_first_n": GENRE_POPULARITY_FIRST_N_SQL,
    "top_by_genre_first_n": TOP_BY_GENRE_FIRST_N_SQL,
    "parse_ratings_csv": PARSE_RATINGS_CSV_SQL,
    "parse_movies_csv": PARSE_MOVIES_CSV_SQL,
    "parse_tags_csv": PARSE_TAGS_CSV_SQL,
    "csv_rejects": CSV_REJECTS_SQL,
    "layered_ratings_job": LAYERED_RATINGS_JOB_SQL,
    "layered_job_from_tables": LAYERED_JOB_FROM_TABLES_SQL,
    "read_silver_ratings_years": CLEAN_RATINGS_SQL,
    "raw_row_counts": RAW_ROW_COUNTS_SQL,
    "describe_raw_ratings": DESCRIBE_RAW_RATINGS_SQL,
    "movie_title_parts": MOVIE_TITLE_PARTS_SQL,
    "rating_days": RATING_DAYS_SQL,
    "movie_genre_tokens": MOVIE_GENRE_TOKENS_SQL,
    "distinct_raw_ratings": DISTINCT_RAW_RATINGS_SQL,
    "rejected_ratings": REJECTED_RATINGS_SQL,
    "rejected_movie_ids": REJECTED_MOVIE_IDS_SQL,
    "movie_rank_in_genre": MOVIE_RANK_IN_GENRE_SQL,
    "ratings_with_movies": RATINGS_WITH_MOVIES_SQL,
    "movie_stats_enriched": MOVIE_STATS_ENRICHED_SQL,
    "ratings_per_year": RATINGS_PER_YEAR_SQL,
    "genre_popularity_by_year": GENRE_POPULARITY_BY_YEAR_SQL,
    "movie_stats_for_years": MOVIE_STATS_FOR_YEARS_SQL,
    "top_movies_by_year": TOP_MOVIES_BY_YEAR_SQL,
    "stream_clean_ratings": CLEAN_RATINGS_SQL,
    "stream_parse_ratings_csv": PARSE_RATINGS_CSV_SQL,
    "stream_movie_rating_stats": MOVIE_RATING_STATS_SQL,
    "stream_genre_popularity": GENRE_POPULARITY_SQL,
    "stream_top_movies": STREAM_TOP_MOVIES_SQL,
    "stream_ratings_by_genre": RATINGS_BY_GENRE_SQL,
    "rating_history": RATING_HISTORY_SQL,
    "rating_sessions": RATING_SESSIONS_SQL,
    "rating_shifts": RATING_SHIFTS_SQL,
    "ratings_with_latest_tag": RATINGS_WITH_LATEST_TAG_SQL,
    "genre_trends": GENRE_TRENDS_SQL,
    "stream_trending_movies": STREAM_TRENDING_MOVIES_SQL,
}
