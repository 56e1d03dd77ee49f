"""SQL fragments for the DuckDB statements that state what reports return.

The statements next to each report are an independent, row-by-row
definition of its result, used to check the Spark plans in tests.
"""

RAW_LIST = "show_id, type, title, director, \"cast\", country, date_added, release_year, rating, duration, listed_in, description"
CATALOGUE_LIST = "show_id, type, title, director, \"cast\", country, date_added, release_year, duration, listed_in, description"
RAW_NAMES = ["show_id", "type", "title", "director", "cast", "country", "date_added",
             "release_year", "rating", "duration", "listed_in", "description"]


def q(name: str) -> str:
    return f'"{name}"'


def complete(prefix: str = "") -> str:
    """All twelve raw text columns present."""
    return " AND ".join(f"{prefix}{q(c)} IS NOT NULL" for c in RAW_NAMES)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def lenient(x: str, to: str = "INTEGER") -> str:
    """The lenient integer cast of text ``x``."""
    t = strip(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') THEN TRY_CAST("
        f"CASE WHEN regexp_extract({t}, '^[+-]?(\\d*)', 1) = '' THEN regexp_extract({t}, '^([+-]?)', 1) || '0' "
        f"ELSE regexp_extract({t}, '^([+-]?\\d*)', 1) END AS {to}) END)"
    )


def spaces_trim(x: str) -> str:
    return f"trim({x}, ' ')"


def has_id(header: str = "header") -> str:
    return f"list_contains(string_split({header}, ','), 'show_id')"


def current_catalogue_cte() -> str:
    """Common table expression ``cat``: the current catalogue."""
    return f"""cat AS (
  SELECT r.show_id, r.type, trim(r.title, ' ') AS title, r.director, r."cast", r.country, r.date_added,
         {lenient('r.release_year')} AS release_year, r.duration, r.listed_in, r.description, r.file_id
  FROM title_rows r JOIN export_files f USING (file_id)
  WHERE {has_id('f.header')} AND {complete('r.')}
  QUALIFY row_number() OVER (PARTITION BY r.show_id ORDER BY f.modified_at DESC, f.path DESC, r.record_no) = 1
)"""
