"""DuckDB reference queries that produce the expected results of the actor jobs."""

CREDITS_CTE = """
credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND film_year IS NOT NULL AND filmid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY actorid, film_year, filmid
        ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST, film DESC NULLS LAST, actor DESC NULLS LAST) = 1
)"""

SNAPSHOTS_CTE = """
careers AS (
    SELECT actorid, y::INT AS current_year,
           first(actor ORDER BY film_year, filmid) FILTER (actor IS NOT NULL) AS actor,
           list({filmid: filmid, film: film, year_released: film_year, votes: votes, rating: rating}
                ORDER BY film_year, filmid) AS films
    FROM (SELECT *, unnest(generate_series(film_year, greatest(2021, (SELECT max(film_year) FROM credits)))) AS y
          FROM credits)
    GROUP BY actorid, y
), snapshots AS (
    SELECT actorid, actor, films,
           ['bad', 'average', 'good', 'star'][1 + len([f FOR f IN [6, 7, 8] IF films[-1].rating > f])] AS quality_class,
           current_year - films[-1].year_released AS years_since_last_film,
           current_year = films[-1].year_released AS is_active,
           current_year
    FROM careers
)"""

VERSIONS_CTE = """
versions AS (
    SELECT actorid, quality_class, is_active, min(current_year) AS start_year, max(current_year) AS end_year
    FROM (SELECT *, current_year - row_number() OVER (
                        PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
          FROM snapshots WHERE current_year <= 2021)
    GROUP BY actorid, quality_class, is_active, island
)"""

ACTORS_CUMULATIVE_STEP = f"WITH {CREDITS_CTE}, {SNAPSHOTS_CTE} SELECT * FROM snapshots WHERE current_year = 1970"

ACTORS_CUMULATIVE_BACKFILL = f"""
WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}
SELECT * FROM snapshots WHERE current_year <= (SELECT max(film_year) FROM credits)"""

ACTORS_SCD2_BACKFILL = f"WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}, {VERSIONS_CTE} SELECT *, 2021 AS current_year FROM versions"

ACTORS_SCD2_STEP = f"""
WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}, {VERSIONS_CTE}
SELECT *, 2021 AS current_year,
       CASE WHEN end_year < 2020 THEN 'historical'
            WHEN end_year = 2020 THEN 'closed'
            WHEN start_year < 2021 THEN 'extended'
            WHEN count(*) OVER (PARTITION BY actorid) = 1 THEN 'new'
            ELSE 'changed' END AS outcome
FROM versions"""

ACTORS_YEARLY_CATCH_UP = f"""
WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}, {VERSIONS_CTE}
SELECT s.actorid, s.current_year, len(s.films) AS film_count, s.quality_class, s.is_active,
       max(v.start_year) AS version_start, count(*) AS version_count
FROM snapshots s JOIN versions v ON v.actorid = s.actorid AND v.start_year <= s.current_year
WHERE s.current_year BETWEEN 2017 AND 2021
GROUP BY ALL"""

ACTOR_CLASS_TRANSITIONS = f"""
WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}
SELECT s.current_year, coalesce(p.quality_class, 'none') AS from_class, s.quality_class AS to_class,
       count(*) AS actors, count(*) FILTER (s.is_active) AS active_actors
FROM snapshots s LEFT JOIN snapshots p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
WHERE s.current_year <= 2021
GROUP BY ALL"""

CREDITS_POINT_IN_TIME_CLASS = f"""
WITH {CREDITS_CTE}, {SNAPSHOTS_CTE}, {VERSIONS_CTE}
SELECT c.actorid, film_year, filmid, rating, quality_class AS prior_class, is_active AS prior_active,
       start_year, end_year
FROM credits c LEFT JOIN versions v ON v.actorid = c.actorid AND film_year - 1 BETWEEN start_year AND end_year"""

ACTOR_CAREER_FROM_SNAPSHOT = f"""
WITH {CREDITS_CTE}
SELECT actorid, count(*) AS film_count, min(film_year) AS first_year, max(film_year) AS last_year,
       greatest(max(years_skipped), 0) AS longest_break,
       sum(rating * votes) FILTER (votes > 0) / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL) AS weighted_rating,
       first(filmid ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST, filmid) AS best_filmid
FROM (SELECT *, film_year - 1 - lag(film_year) OVER (PARTITION BY actorid ORDER BY film_year) AS years_skipped
      FROM credits WHERE film_year <= 2021)
GROUP BY actorid"""

COSTAR_DISTANCE = """
WITH RECURSIVE roles AS (
    SELECT DISTINCT actorid, filmid FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL
), costars AS (
    SELECT DISTINCT a.actorid, b.actorid AS other FROM roles a JOIN roles b USING (filmid)
), reached(actorid, distance, via_actorid) USING KEY (actorid) AS (
    (SELECT actorid, 0, NULL::VARCHAR FROM roles GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1)
    UNION
    SELECT other, min(distance) + 1, min(actorid)
    FROM reached JOIN costars USING (actorid)
    WHERE other NOT IN (SELECT actorid FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM (SELECT DISTINCT actorid FROM roles) LEFT JOIN reached USING (actorid)"""
