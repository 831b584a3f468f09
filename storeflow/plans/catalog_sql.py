"""Reference SQL for the catalogue queries, in DuckDB's dialect.

Each constant states what the Spark query of the same name in
``storeflow.plans.catalog`` returns, over the ``catalog_lines`` table.
"""

from __future__ import annotations

_CONTENT = """content AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f, len(string_split(line, chr(9))) AS n
  FROM catalog_lines WHERE line <> '' AND NOT starts_with(line, '#')
)"""


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS INTEGER) END"


_ROWS = f"""{_CONTENT},
rows AS (
  SELECT {_int('f[1]')} AS show_id, f[2] AS type, f[3] AS title, f[4] AS director, f[5] AS "cast",
    f[6] AS country, f[7] AS date_added, {_int('f[8]')} AS release_year, f[9] AS rating,
    f[10] AS duration, f[11] AS listed_in, f[12] AS description
  FROM content WHERE n = 12
),
cleaned AS (
  SELECT show_id,
    CASE WHEN type IN ('Movie', 'TV Show') THEN type
         WHEN ends_with(duration, 'min') THEN 'Movie' ELSE 'TV Show' END AS type,
    title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description
  FROM rows
)"""

COMMENT_LINES = "SELECT file_name, line_no, line FROM catalog_lines WHERE starts_with(line, '#')"

CATALOG_REJECTED_LINES = f"""WITH {_CONTENT}
SELECT file_name, line_no, line, CAST(n AS INTEGER) AS field_count,
  CASE WHEN n > 12 THEN 'too_many' ELSE 'too_few' END AS problem
FROM content WHERE n <> 12"""

CLEANED_CATALOG = f"WITH {_ROWS}\nSELECT * FROM cleaned"

INVALID_CATEGORY = f"""WITH {_ROWS}
SELECT show_id, type AS raw_type, duration, type = '' AS blank FROM rows WHERE type NOT IN ('Movie', 'TV Show')"""

LIST_COLUMN_STATS = f"""WITH {_ROWS},
sized AS (
  SELECT show_id, title,
    CAST(len(list_filter(list_transform(string_split("cast", ','), lambda x: trim(x)), lambda x: x <> '')) AS INTEGER)
      AS cast_size
  FROM cleaned
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY cast_size DESC) AS INTEGER) AS place FROM sized)
SELECT show_id, title, cast_size, place FROM ranked WHERE place <= 10"""

SPLIT_PERSON_NAMES = f"""WITH {_ROWS},
names AS (
  SELECT show_id, list_filter(list_transform(string_split(director, ','), lambda x: trim(x)), lambda x: x <> '') AS l
  FROM cleaned
),
each AS (
  SELECT show_id, i AS position, l[i] AS director_name
  FROM (SELECT show_id, l, unnest(range(1, len(l) + 1)) AS i FROM names)
),
words AS (SELECT *, list_filter(string_split(director_name, ' '), lambda x: x <> '') AS w FROM each)
SELECT show_id, CAST(position AS INTEGER) AS position, director_name, w[1] AS first_name,
  CASE WHEN len(w) > 2 THEN array_to_string(w[2:len(w) - 1], ' ') END AS middle_name,
  CASE WHEN len(w) >= 2 THEN w[len(w)] END AS last_name
FROM words"""

NORMALIZE_DATES = f"""WITH {_ROWS}
SELECT show_id, date_added,
  CASE
    WHEN regexp_matches(trim(date_added), '^[A-Z][a-z]+ [0-9]{{1,2}}, [0-9]{{4}}$')
      THEN CAST(try_strptime(trim(date_added), '%B %d, %Y') AS DATE)
    WHEN regexp_matches(trim(date_added), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      THEN CAST(try_strptime(trim(date_added), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(date_added), '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
      THEN CAST(try_strptime(trim(date_added), '%d/%m/%Y') AS DATE)
    WHEN regexp_matches(trim(date_added), '^[0-9]{{2}} [A-Z][a-z]{{2}} [0-9]{{4}}$')
      THEN CAST(try_strptime(trim(date_added), '%d %b %Y') AS DATE)
  END AS added_on
FROM cleaned"""
