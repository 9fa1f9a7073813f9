"""SQL building blocks (DuckDB dialect) that state what the jobs compute.

Each is a named common table expression over the site's tables, registered
as views under their table names. The jobs' own SQL statements in the plan
modules are assembled from these pieces; tests run them in DuckDB and
compare with the Spark results.
"""

INT_RE = r"[+-]?[0-9]+"
NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# The catalogue: valid movie lines, one row per mid, smallest joined line wins.
CATALOGUE_CTE = f"""
catalogue_split AS (
    SELECT list_transform(string_split(line, '^'), lambda x: trim(x, ' ')) AS f FROM movie_lines
),
catalogue_valid AS (
    SELECT CASE WHEN regexp_full_match(f[1], '{INT_RE}') THEN TRY_CAST(f[1] AS BIGINT) END AS mid, f
    FROM catalogue_split WHERE len(f) = 10
),
catalogue_ranked AS (
    SELECT mid, f, row_number() OVER (PARTITION BY mid ORDER BY array_to_string(f, '^')) AS rn
    FROM catalogue_valid WHERE mid IS NOT NULL
),
catalogue AS (
    SELECT mid, f[2] AS name, f[3] AS descri, f[4] AS timelong, f[5] AS issue, f[6] AS shoot,
           f[7] AS language, f[8] AS genres, f[9] AS actors, f[10] AS directors
    FROM catalogue_ranked WHERE rn = 1
)"""

# Usernames resolved to one uid, or null when rows disagree.
NAMES_CTE = """
names AS (
    SELECT username, CASE WHEN count(DISTINCT uid) = 1 THEN min(uid) END AS uid
    FROM user_accounts GROUP BY username
)"""

# Mean score per movie.
AVERAGES_CTE = """
averages AS (SELECT mid, avg(score) AS avg_score FROM ratings GROUP BY mid)"""

# Ratings with times in seconds.
RATINGS_SECONDS_CTE = """
ratings_s AS (
    SELECT uid, mid, score,
           CASE WHEN "timestamp" > 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS ts
    FROM ratings
)"""

# Per (uid, mid): the latest rating by time, ties by higher score.
LATEST_RATINGS_CTE = (
    RATINGS_SECONDS_CTE
    + """,
latest AS (
    SELECT uid, mid, score, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, score DESC) AS rn FROM ratings_s
    ) WHERE rn = 1
)"""
)

GENRES_VALUES = (
    "(VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), ('Documentary'), ('Drama'), "
    "('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'), ('Music'), ('Mystery'), ('Romance'), "
    "('Science'), ('Tv'), ('Thriller'), ('War'), ('Western')) AS g(genre)"
)

MONTHLY_CTE = (
    RATINGS_SECONDS_CTE
    + """,
monthly AS (
    SELECT mid,
           CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) * 100
                + month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS yearmonth,
           count(*) AS count
    FROM ratings_s GROUP BY ALL
)"""
)

GENRE_TOP_CTE = f"""
scored AS (SELECT c.mid, c.name, c.genres, a.avg_score FROM catalogue c JOIN averages a USING (mid)),
genre_top AS (
    SELECT genre, CAST(rank AS INTEGER) AS rank, mid, avg_score FROM (
        SELECT g.genre, s.mid, s.avg_score,
               row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_score DESC, s.mid) AS rank
        FROM scored s JOIN {GENRES_VALUES} ON contains(lower(coalesce(s.genres, '')), lower(g.genre))
    ) WHERE rank <= 10
)"""

RELEASE_DATE_SQL = (
    "CASE WHEN regexp_full_match(issue, '(January|February|March|April|May|June|July|August|September|October"
    "|November|December) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(issue, '%B %d, %Y') AS DATE) END"
)

# Rating payloads and valid typed events from the application log.
EVENTS_CTE = f"""
payloads AS (
    SELECT pos, logged_at, trim(split_part(line, 'MOVIE_RATING_PREFIX:', 2), ' ') AS payload
    FROM app_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')
),
payload_fields AS (
    SELECT pos, list_transform(string_split(payload, '|'), lambda x: trim(x, ' ')) AS f FROM payloads
),
events AS (
    SELECT pos, TRY_CAST(f[1] AS BIGINT) AS uid, TRY_CAST(f[2] AS BIGINT) AS mid, TRY_CAST(f[3] AS DOUBLE) AS score,
           TRY_CAST(f[4] AS BIGINT) AS "timestamp"
    FROM payload_fields
    WHERE len(f) = 4
      AND regexp_full_match(f[1], '{INT_RE}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '{INT_RE}') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '{NUM_RE}')
      AND regexp_full_match(f[4], '{INT_RE}') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
recent AS (
    SELECT * FROM (
        SELECT uid, pos, mid, score, "timestamp",
               CAST(row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, pos DESC) AS INTEGER) AS recency
        FROM events
    ) WHERE recency <= 40
),
triggers AS (SELECT uid, mid FROM recent WHERE recency = 1),
recs_once AS (SELECT mid FROM movie_recs GROUP BY mid HAVING count(*) = 1),
edges AS (
    SELECT mid, e.rid, max(e.r) AS sim
    FROM (SELECT mid, unnest(recs) AS e FROM movie_recs WHERE mid IN (SELECT mid FROM recs_once))
    GROUP BY mid, e.rid
),
seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM events),
candidates AS (
    SELECT * FROM (
        SELECT t.uid, CAST(row_number() OVER (PARTITION BY t.uid ORDER BY x.sim DESC, x.rid) AS INTEGER) AS rank,
               x.rid, x.sim
        FROM triggers t JOIN edges x ON x.mid = t.mid
        WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.uid = t.uid AND s.mid = x.rid)
    ) WHERE rank <= 20
),
scored AS (
    SELECT c.uid, c.rid AS mid,
           round(avg(x.sim * r.score) + log2(greatest(1, count(*) FILTER (WHERE r.score > 3)))
               - log2(greatest(1, count(*) FILTER (WHERE r.score <= 3))), 9) AS score
    FROM candidates c JOIN recent r ON r.uid = c.uid AND r.recency <= 20
    JOIN edges x ON x.mid = c.rid AND x.rid = r.mid
    WHERE x.sim > 0.6
    GROUP BY c.uid, c.rid
)"""
