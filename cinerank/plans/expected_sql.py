"""DuckDB SQL stating what each named job returns.

These queries are an independent second implementation of the parsing and
reporting rules, used by the test suite to check the Spark jobs. They run in
DuckDB over views named after the line tables (``rating_lines``,
``movie_lines``, ``favorite_lines``, ``title_lines``, ``count_lines``).
Shared steps are common table expressions, composed below into one complete
statement per job.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    # Characters U+0000 to U+0020 removed from both ends.
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int64(x: str, signed: bool = True) -> str:
    sign = "[+-]?" if signed else ""
    return f"(regexp_full_match({x}, '{sign}[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


def _quotes(x: str) -> str:
    return f"(length({x}) - length(replace({x}, '\"', '')))"


def _unquote(x: str) -> str:
    return (
        f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)"
    )


_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_CSV3 = f"^{_FIELD},{_FIELD},{_FIELD}$"
_FIRST = '^("(?:[^"]|"")*"|[^,]*)'
_LEGACY = '^([0-9]+),"?(.*?)"?,(.*)$'
_WS = "[ \\t\\n\\x0B\\f\\r]"

# Rating lines: one row per source line with its outcome and typed values.
def _rating_ctes(prefix: str = "", where: str = "") -> str:
    p = prefix
    return f"""
{p}r_src AS (SELECT DISTINCT file, "offset", line, landed FROM rating_lines {where}),
{p}r_split AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM {p}r_src
),
{p}r_class AS (
  SELECT file, "offset", line, landed,
    CASE
      WHEN f[1] = 'userId' THEN 'header'
      WHEN NOT coalesce({_int64('f[1]')}, false) THEN 'bad_user_id'
      WHEN len(f) < 3 OR f[2] = '' OR f[3] = '' THEN 'missing_field'
      WHEN NOT coalesce({_int64(_trim('f[2]'))}, false) THEN 'bad_movie_id'
      WHEN NOT coalesce(regexp_full_match({_trim('f[3]')},
             '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') OR {_trim('f[3]')} = 'NaN', false)
        THEN 'bad_rating'
      ELSE 'accepted'
    END AS outcome,
    f
  FROM {p}r_split
),
{p}ratings AS (
  SELECT file, "offset",
    CAST(f[1] AS BIGINT) AS user_id,
    CAST({_trim('f[2]')} AS BIGINT) AS movie_id,
    CAST({_trim('f[3]')} AS DOUBLE) AS rating
  FROM {p}r_class WHERE outcome = 'accepted'
),
{p}favorites AS (
  SELECT user_id,
    arg_min(movie_id, (-rating, movie_id))
      FILTER (WHERE rating > 0 AND NOT isnan(rating) AND movie_id IS NOT NULL) AS movie_id,
    max(rating) FILTER (WHERE rating > 0 AND NOT isnan(rating) AND movie_id IS NOT NULL)
      AS top_rating,
    count(*) AS ratings
  FROM {p}ratings GROUP BY user_id
)"""


RATING_CTES = _rating_ctes()

# Catalog lines under standard CSV reading.
MOVIE_CTES = f"""
m_trim AS (SELECT file, "offset", line, {_trim('line')} AS t FROM movie_lines),
m_parse AS (
  SELECT *,
    {_unquote(f"regexp_extract(t, '{_FIRST}', 1)")} AS first_field,
    regexp_matches(t, '{_CSV3}') AS parsed,
    {_unquote(f"regexp_extract(t, '{_CSV3}', 1)")} AS id_raw,
    {_trim(_unquote(f"regexp_extract(t, '{_CSV3}', 2)"))} AS title,
    {_trim(_unquote(f"regexp_extract(t, '{_CSV3}', 3)"))} AS genres
  FROM m_trim
),
m_class AS (
  SELECT file, "offset", line, id_raw, title, genres,
    CASE
      WHEN first_field = 'movieId' THEN 'header'
      WHEN {_quotes('t')} % 2 = 1 THEN 'bad_quotes'
      WHEN NOT parsed OR NOT regexp_full_match(id_raw, '[0-9]+') THEN 'malformed'
      WHEN try_cast(id_raw AS BIGINT) IS NULL THEN 'bad_movie_id'
      WHEN length(title) = 0 OR length(genres) = 0 THEN 'missing_field'
      ELSE 'accepted'
    END AS outcome
  FROM m_parse
),
movies AS (
  SELECT file, "offset", CAST(id_raw AS BIGINT) AS movie_id, title, genres
  FROM m_class WHERE outcome = 'accepted'
),
movie_titles AS (
  SELECT movie_id, string_agg(title, ' ' ORDER BY title) AS title FROM movies GROUP BY movie_id
)"""

# Catalog lines under the older pattern and quote rules.
LEGACY_MOVIE_CTES = f"""
l_trim AS (SELECT file, "offset", line, {_trim('line')} AS t FROM movie_lines),
l_parse AS (
  SELECT *,
    regexp_replace(t, '"+$', '') AS t_open,
    regexp_matches(t, '{_LEGACY}') AS matched,
    regexp_extract(t, '{_LEGACY}', 1) AS id_raw,
    {_trim(f"regexp_extract(t, '{_LEGACY}', 2)")} AS title,
    {_trim(f"regexp_extract(t, '{_LEGACY}', 3)")} AS genres
  FROM l_trim
),
l_class AS (
  SELECT file, "offset", line, id_raw, title, genres,
    CASE
      WHEN split_part(t, ',', 1) = 'movieId' THEN 'header'
      WHEN contains(t, '"')
        AND (CASE WHEN t_open = '' THEN 0 ELSE {_quotes('t_open')} + 1 END) % 2 = 1
        THEN 'bad_quotes'
      WHEN NOT matched THEN 'malformed'
      WHEN try_cast(id_raw AS BIGINT) IS NULL THEN 'bad_movie_id'
      WHEN length(title) = 0 OR length(genres) = 0 THEN 'missing_field'
      ELSE 'accepted'
    END AS outcome
  FROM l_parse
),
legacy_movies AS (
  SELECT file, "offset", CAST(id_raw AS BIGINT) AS movie_id, title, genres
  FROM l_class WHERE outcome = 'accepted'
),
legacy_titles AS (
  SELECT movie_id, string_agg(title, ' ' ORDER BY title) AS title
  FROM legacy_movies GROUP BY movie_id
)"""

# Hand-off files.
HANDOFF_CTES = f"""
fav_split AS (
  SELECT *, string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') AS p
  FROM favorite_lines
),
fav_class AS (
  SELECT file, "offset", line,
    coalesce(len(p) = 2 AND {_int64('p[1]')} AND {_int64('p[2]')}, false) AS kept, p
  FROM fav_split
),
exported AS (
  SELECT file, "offset", CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id
  FROM fav_class WHERE kept
),
ut_split AS (
  SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS p FROM title_lines
),
ut_class AS (SELECT file, "offset", line, len(p) = 2 AS kept, p FROM ut_split),
user_titles AS (
  SELECT file, "offset", p[1] AS key, {_trim('p[2]')} AS title FROM ut_class WHERE kept
),
lc_split AS (
  SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS p FROM count_lines
),
lc_class AS (
  SELECT file, "offset", line,
    coalesce(len(p) = 2 AND {_int64(_trim('p[2]'))}, false) AS kept, p
  FROM lc_split
),
saved_counts AS (
  SELECT file, "offset", {_trim('p[1]')} AS title, CAST({_trim('p[2]')} AS BIGINT) AS like_count
  FROM lc_class WHERE kept
)"""

# Favorites joined to titles and counted per title.
LIKE_CTES = """
user_favorite_titles AS (
  SELECT f.user_id, t.title FROM favorites f JOIN movie_titles t USING (movie_id)
),
favorite_counts AS (
  SELECT title, count(*) AS like_count FROM user_favorite_titles GROUP BY title
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_R = _with(RATING_CTES)
_M = _with(MOVIE_CTES)
_L = _with(LEGACY_MOVIE_CTES)
_H = _with(HANDOFF_CTES)
_RM = _with(RATING_CTES, MOVIE_CTES)
_RML = _with(RATING_CTES, MOVIE_CTES, LIKE_CTES)
_HM = _with(HANDOFF_CTES, MOVIE_CTES)

CLEAN_RATINGS = _R + "SELECT * FROM ratings"
REJECTED_RATINGS = (
    _R + "SELECT file, \"offset\", line, outcome AS reason FROM r_class "
    "WHERE outcome NOT IN ('header', 'accepted')"
)
DISTINCT_RATING_LINES = (
    _R + "SELECT file, \"offset\", line, landed AT TIME ZONE 'UTC' AS landed FROM r_src"
)
HIGHEST_RATED = _R + "SELECT user_id, movie_id FROM favorites"
FAVORITE_TEXT_LINES = (
    _R + "SELECT CAST(user_id AS VARCHAR) || chr(9) || coalesce(CAST(movie_id AS VARCHAR), '') "
    "AS line FROM favorites"
)
FAVORITES_WITH_RATING = (
    _R + "SELECT user_id, movie_id, top_rating AS rating, ratings FROM favorites"
)
USERS_WITHOUT_FAVORITE = _R + "SELECT user_id, ratings FROM favorites WHERE movie_id IS NULL"
TIED_FAVORITES = _R + """
SELECT user_id, top_rating, list_sort(list(DISTINCT r.movie_id)) AS movie_ids,
       CAST(count(DISTINCT r.movie_id) AS BIGINT) AS tied
FROM ratings r JOIN favorites f USING (user_id)
WHERE r.rating = f.top_rating
GROUP BY user_id, top_rating
HAVING count(DISTINCT r.movie_id) >= 2"""
RERATED_MOVIES = _R + """
SELECT user_id, movie_id, count(*) AS lines, list_sort(list(DISTINCT rating)) AS ratings
FROM ratings GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2"""
FILE_LINE_ACCOUNTING = _R + """
SELECT file, max(landed) AT TIME ZONE 'UTC' AS landed, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'header') AS headers,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome NOT IN ('header', 'accepted')) AS rejected
FROM r_class GROUP BY file"""

CLEAN_MOVIES = _M + "SELECT * FROM movies"
REJECTED_MOVIES = (
    _M + "SELECT file, \"offset\", line, outcome AS reason FROM m_class "
    "WHERE outcome NOT IN ('header', 'accepted')"
)
MOVIE_TITLES = _M + "SELECT * FROM movie_titles"
REPEATED_MOVIE_IDS = _M + """
SELECT movie_id, count(*) AS lines, list(title ORDER BY title) AS titles
FROM movies GROUP BY movie_id HAVING count(*) >= 2"""
SHARED_TITLES = _M + """
SELECT title, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS ids
FROM movie_titles GROUP BY title HAVING count(*) >= 2"""
DUPLICATE_TITLE_REPORT_STANDARD = _M + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM (SELECT title, count(*) AS like_count FROM movie_titles GROUP BY title)
GROUP BY like_count"""

CLEAN_MOVIES_LEGACY = _L + "SELECT * FROM legacy_movies"
REJECTED_MOVIES_LEGACY = (
    _L + "SELECT file, \"offset\", line, outcome AS reason FROM l_class "
    "WHERE outcome NOT IN ('header', 'accepted')"
)
MOVIE_TITLES_AS_CODED = _L + "SELECT * FROM legacy_titles"
DUPLICATE_TITLE_REPORT = _L + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM (SELECT title, count(*) AS like_count FROM legacy_titles GROUP BY title)
GROUP BY like_count"""

QUOTING_DIFF = _with(MOVIE_CTES, LEGACY_MOVIE_CTES) + """
SELECT s.file, s."offset", s.line, s.outcome AS standard_outcome, l.outcome AS legacy_outcome,
       CASE WHEN s.outcome = 'accepted' THEN s.title END AS standard_title,
       CASE WHEN l.outcome = 'accepted' THEN l.title END AS legacy_title
FROM m_class s JOIN l_class l USING (file, "offset")
WHERE s.outcome <> l.outcome
   OR (s.outcome = 'accepted' AND l.outcome = 'accepted'
       AND (s.title <> l.title OR s.genres <> l.genres))"""

INGEST_SUMMARY = _RM + """
SELECT 'ratings' AS dataset, outcome, count(*) AS lines FROM r_class GROUP BY outcome
UNION ALL
SELECT 'movies' AS dataset, outcome, count(*) AS lines FROM m_class GROUP BY outcome"""

FAVORITE_TITLES = _RML + "SELECT user_id, title FROM user_favorite_titles"
FAVORITE_LIKE_COUNTS = _RML + "SELECT title, like_count FROM favorite_counts"
FAVORITES_REPORT = _RML + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM favorite_counts GROUP BY like_count"""
FAVORITE_LIKE_GROUPS_LIST = _RML + """
SELECT like_count, list(title ORDER BY title) AS titles FROM favorite_counts GROUP BY like_count"""
LIKE_COUNT_HISTOGRAM = _RML + """
SELECT like_count, count(*) AS titles FROM favorite_counts GROUP BY like_count"""
TOP_LIKED_TITLES = _RML + """
SELECT CAST(row_number() OVER (ORDER BY like_count DESC, title) AS BIGINT) AS rank,
       title, like_count
FROM favorite_counts ORDER BY like_count DESC, title LIMIT 10"""
UNMATCHED_FAVORITES = _RM + """
SELECT user_id, movie_id FROM favorites
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)"""
LIKES_PER_MOVIE = _RM + """
SELECT movie_id, count(*) AS like_count,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalog
FROM favorites WHERE movie_id IS NOT NULL GROUP BY movie_id"""

READ_FAVORITES = _H + "SELECT * FROM exported"
READ_USER_TITLES = _H + "SELECT * FROM user_titles"
READ_LIKE_COUNTS = _H + "SELECT * FROM saved_counts"
DROPPED_HANDOFF_LINES = _H + """
SELECT 'favorites' AS dataset, file, "offset", line FROM fav_class WHERE NOT kept
UNION ALL
SELECT 'user_titles' AS dataset, file, "offset", line FROM ut_class WHERE NOT kept
UNION ALL
SELECT 'like_counts' AS dataset, file, "offset", line FROM lc_class WHERE NOT kept"""
LIKE_COUNT = _H + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM (SELECT title, count(*) AS like_count FROM user_titles GROUP BY title)
GROUP BY like_count"""
LIKE_COUNTS_ORDERED = _H + """
SELECT CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS position, title, like_count
FROM (SELECT title, count(*) AS like_count FROM user_titles GROUP BY title)"""
TITLES_BY_LIKE_COUNT = _H + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM saved_counts GROUP BY like_count"""

JOIN_OPERATION = _HM + """
SELECT e.user_id, t.title FROM exported e JOIN movie_titles t USING (movie_id)"""
FAVORITE_FILE_REPORT = _HM + """
SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles
FROM (SELECT t.title, count(*) AS like_count
      FROM exported e JOIN movie_titles t USING (movie_id) GROUP BY t.title)
GROUP BY like_count"""
TAGGED_UNION = _HM + """
SELECT movie_id, 'M' AS source, CAST(NULL AS BIGINT) AS user_id, title FROM movies
UNION ALL
SELECT movie_id, 'U' AS source, user_id, CAST(NULL AS VARCHAR) AS title FROM exported"""

FAVORITES_MERGE = _with(
    RATING_CTES,
    _rating_ctes("old_", "WHERE landed < TIMESTAMPTZ '2026-01-01 00:00:00+00'"),
) + """
SELECT a.user_id, a.movie_id, o.movie_id AS previous_movie_id,
       CASE WHEN o.user_id IS NULL THEN 'new'
            WHEN a.movie_id IS NOT DISTINCT FROM o.movie_id THEN 'unchanged'
            ELSE 'changed' END AS change
FROM favorites a LEFT JOIN old_favorites o USING (user_id)"""

FAVORITES_WITHDRAWAL = _with(
    RATING_CTES,
    _rating_ctes("kept_", "WHERE file <> (SELECT file FROM rating_lines ORDER BY landed DESC, file DESC LIMIT 1)"),
) + """
SELECT a.user_id, a.movie_id AS previous_movie_id, k.movie_id,
       CASE WHEN k.user_id IS NULL THEN 'removed'
            WHEN a.movie_id IS NOT DISTINCT FROM k.movie_id THEN 'unchanged'
            ELSE 'changed' END AS change
FROM favorites a LEFT JOIN kept_favorites k USING (user_id)"""
FAVORITES_AUDIT = _with(RATING_CTES, HANDOFF_CTES) + """,
given AS (SELECT user_id, list_sort(list(DISTINCT movie_id)) AS ids FROM exported GROUP BY user_id),
both_sides AS (
  SELECT coalesce(g.user_id, f.user_id) AS user_id, coalesce(g.ids, []) AS ids, f.movie_id, f.top_rating
  FROM given g FULL JOIN (SELECT * FROM favorites WHERE movie_id IS NOT NULL) f ON g.user_id = f.user_id
)
SELECT user_id, ids AS exported, movie_id,
       CASE WHEN len(ids) = 0 THEN 'not_exported'
            WHEN len(ids) > 1 THEN 'conflicting'
            WHEN movie_id IS NULL THEN 'no_favorite'
            WHEN ids[1] = movie_id THEN 'same'
            WHEN (user_id, ids[1], top_rating) IN (SELECT (user_id, movie_id, rating) FROM ratings) THEN 'tied'
            ELSE 'different' END AS verdict
FROM both_sides"""
FAVORITE_MOVES = _RM + """,
dated AS (
  SELECT r.*, CAST(s.landed AT TIME ZONE 'UTC' AS DATE) AS landed_date
  FROM ratings r JOIN r_src s USING (file, "offset")
),
days AS (SELECT DISTINCT user_id, landed_date FROM dated),
standing AS (
  SELECT d.user_id, d.landed_date,
    arg_min(r.movie_id, (-r.rating, r.movie_id)) FILTER (WHERE r.rating > 0 AND NOT isnan(r.rating)) AS movie_id
  FROM days d JOIN dated r ON r.user_id = d.user_id AND r.landed_date <= d.landed_date
  GROUP BY d.user_id, d.landed_date
),
moves AS (
  SELECT *, lag(movie_id) OVER (PARTITION BY user_id ORDER BY landed_date) AS previous_movie_id FROM standing
)
SELECT landed_date, user_id, previous_movie_id, m.movie_id, p.title AS previous_title, t.title
FROM moves m LEFT JOIN movie_titles p ON p.movie_id = previous_movie_id
LEFT JOIN movie_titles t ON t.movie_id = m.movie_id
WHERE m.movie_id IS DISTINCT FROM previous_movie_id"""
GENRE_LIKE_REPORT = _RM + f""",
genres AS (
  SELECT DISTINCT movie_id, {_trim('piece')} AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
),
likes AS (
  SELECT genre, title, count(*) AS n
  FROM genres JOIN movie_titles USING (movie_id) JOIN favorites USING (movie_id) GROUP BY genre, title
)
SELECT genre, count(*) AS movies,
       CAST(coalesce((SELECT sum(n) FROM likes l WHERE l.genre = g.genre), 0) AS BIGINT) AS like_count,
       (SELECT arg_min(title, (-n, title)) FROM likes l WHERE l.genre = g.genre) AS top_title
FROM genres g WHERE genre <> '' GROUP BY genre"""

# Job name -> statement.
BY_JOB = {
    "clean_ratings": CLEAN_RATINGS,
    "rejected_ratings": REJECTED_RATINGS,
    "distinct_rating_lines": DISTINCT_RATING_LINES,
    "highest_rated": HIGHEST_RATED,
    "favorite_text_lines": FAVORITE_TEXT_LINES,
    "favorites_with_rating": FAVORITES_WITH_RATING,
    "users_without_favorite": USERS_WITHOUT_FAVORITE,
    "tied_favorites": TIED_FAVORITES,
    "rerated_movies": RERATED_MOVIES,
    "file_line_accounting": FILE_LINE_ACCOUNTING,
    "clean_movies": CLEAN_MOVIES,
    "rejected_movies": REJECTED_MOVIES,
    "movie_titles": MOVIE_TITLES,
    "repeated_movie_ids": REPEATED_MOVIE_IDS,
    "shared_titles": SHARED_TITLES,
    "duplicate_title_report_standard": DUPLICATE_TITLE_REPORT_STANDARD,
    "clean_movies_legacy": CLEAN_MOVIES_LEGACY,
    "rejected_movies_legacy": REJECTED_MOVIES_LEGACY,
    "movie_titles_as_coded": MOVIE_TITLES_AS_CODED,
    "duplicate_title_report": DUPLICATE_TITLE_REPORT,
    "quoting_diff": QUOTING_DIFF,
    "ingest_summary": INGEST_SUMMARY,
    "favorite_titles": FAVORITE_TITLES,
    "favorite_like_counts": FAVORITE_LIKE_COUNTS,
    "favorites_report": FAVORITES_REPORT,
    "favorite_like_groups_list": FAVORITE_LIKE_GROUPS_LIST,
    "like_count_histogram": LIKE_COUNT_HISTOGRAM,
    "top_liked_titles": TOP_LIKED_TITLES,
    "unmatched_favorites": UNMATCHED_FAVORITES,
    "likes_per_movie": LIKES_PER_MOVIE,
    "read_favorites": READ_FAVORITES,
    "read_user_titles": READ_USER_TITLES,
    "read_like_counts": READ_LIKE_COUNTS,
    "dropped_handoff_lines": DROPPED_HANDOFF_LINES,
    "like_count": LIKE_COUNT,
    "like_counts_ordered": LIKE_COUNTS_ORDERED,
    "titles_by_like_count": TITLES_BY_LIKE_COUNT,
    "join_operation": JOIN_OPERATION,
    "favorite_file_report": FAVORITE_FILE_REPORT,
    "tagged_union": TAGGED_UNION,
    "favorites_merge": FAVORITES_MERGE,
    "favorites_withdrawal": FAVORITES_WITHDRAWAL,
    "favorites_audit": FAVORITES_AUDIT,
    "favorite_moves": FAVORITE_MOVES,
    "genre_like_report": GENRE_LIKE_REPORT,
}
