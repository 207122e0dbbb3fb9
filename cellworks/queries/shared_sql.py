"""DuckDB subqueries shared by the SQL reference queries.

They implement the rules as directly as possible and share no logic with the Spark operators.
"""

from __future__ import annotations

from cellworks.functions.text import (
    ASCII,
    FULL_WIDTH,
    HALF_WIDTH,
    LATIN,
    CHINESE_NUMERALS,
    CJK_CHAR_CLASS,
)

RUN_PATTERN = f"[{CJK_CHAR_CLASS}]+"
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)*"
LATIN_LETTERS = "a-zß-öø-ÿ"


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def folded(text: str, letters: str = LATIN_LETTERS) -> str:
    uppercase = (LATIN if letters == LATIN_LETTERS else ASCII).capitals
    half_width_expr = (
        f"translate({text}, {quote_literal(FULL_WIDTH)}, {quote_literal(HALF_WIDTH)})"
    )
    return f"translate({half_width_expr}, '{uppercase}', '{uppercase.lower()}')"


def mixed_token_pattern(letters: str) -> str:
    return f"[{letters}0-9]+(?:[#&+.@_-]+[{letters}0-9]+)*"


def regex_matches(pattern: str) -> str:
    """Select ``(id, pos, word)`` for each match of ``pattern`` in ``texts(id, text)``."""
    return f"""(
        SELECT id, word,
               (sum(length(with_gap)) OVER (PARTITION BY id ORDER BY no)
                - length(word))::BIGINT AS pos
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS no,
                     unnest(regexp_extract_all(text, '(?s).*?(?:{pattern})')) AS with_gap
              FROM (SELECT *, regexp_extract_all(text, '{pattern}') AS words FROM texts)))"""


def term_matches(kind: str, lexicon: str = "lexicon") -> str:
    """Select ``(id, pos, word)`` for each match of a ``kind`` term in ``runs(id, pos, word)``."""
    terms = (
        f"(SELECT DISTINCT term FROM {lexicon} WHERE kind = '{kind}' AND term <> '')"
    )
    return f"""(
        SELECT id, pos + i AS pos, term AS word
        FROM (SELECT id, pos, i, substr(word, i + 1, n) AS piece
              FROM (SELECT *, unnest(range(length(word))) AS i FROM runs)
              JOIN (SELECT DISTINCT length(term) AS n FROM {terms}) ON n <= length(word) - i)
        JOIN {terms} ON term = piece)"""


def characters(spans: str) -> str:
    """Explode ``spans`` into one ``(id, pos, word)`` row per character."""
    return f"""(
        SELECT id, pos + unnest(range(length(word))) AS pos, unnest(string_split(word, '')) AS word
        FROM {spans})"""


def tokens(source: str, lexicon: str = "lexicon") -> str:
    """Tokenize ``source``, replacing ``line`` with ``id``, ``start_pos`` and ``word`` per token."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {source}),
        texts AS MATERIALIZED (SELECT id, {folded("line")} AS text FROM numbered),
        runs AS MATERIALIZED {regex_matches(RUN_PATTERN)},
        spans AS MATERIALIZED (
            SELECT id, pos, word FROM {term_matches("word", lexicon)}
            UNION SELECT id, pos, word FROM {regex_matches(f"[{CHINESE_NUMERALS}]+")}
            UNION SELECT id, pos, word FROM {term_matches("unit", lexicon)} JOIN texts USING (id)
                  WHERE pos > 0 AND regexp_matches(substr(text, pos, 1), '[0-9{CHINESE_NUMERALS}]')),
        found AS (
            SELECT id, pos, word FROM spans
            UNION ALL SELECT id, pos, word FROM {characters("runs")}
                      ANTI JOIN {characters("spans")} USING (id, pos)
            UNION ALL SELECT id, pos, word FROM {regex_matches(f"[{LATIN_LETTERS}]+")}
            UNION ALL SELECT id, pos, word FROM {regex_matches(NUMBER_PATTERN)}
            UNION ALL SELECT id, pos, word FROM {regex_matches(mixed_token_pattern(LATIN_LETTERS))}
                      WHERE NOT regexp_full_match(word, '[{LATIN_LETTERS}]+|{NUMBER_PATTERN}'))
        SELECT numbered.* EXCLUDE (line), pos AS start_pos, word
        FROM found JOIN numbered USING (id))"""


def newest(cells: str, versions: int = 1, tie_break: str = "") -> str:
    """Select each cell's latest ``versions``, breaking ``ts`` ties by ``tie_break``, then value."""
    return f"""(
        SELECT row_key, family, qualifier, ts, value
        FROM (SELECT * FROM {cells}
              QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                         ORDER BY {tie_break} value DESC) = 1)
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY ts DESC) <= {versions})"""


def upserted(target: str, updates: str, versions: int = 3) -> str:
    combined_cells = (
        f"(SELECT *, 0 AS later FROM {target} UNION ALL SELECT *, 1 FROM {updates})"
    )
    return newest(combined_cells, versions, "later DESC,")


def after_puts(target: str, versions: int) -> str:
    """Select the cells of ``target`` after applying the valid ``student_puts``."""
    combined_cells = f"""(
        SELECT *, NULL::BIGINT AS put_id FROM {target}
        UNION ALL
        SELECT row_key, c.family, c.qualifier,
               coalesce(c.ts, floor(epoch_us(arrived_at) / 1000)::BIGINT), c.value, put_id
        FROM (SELECT *, unnest(cells) AS c
              FROM student_puts ANTI JOIN {REJECTIONS} USING (put_id)))"""
    return newest(combined_cells, versions, "put_id DESC NULLS LAST,")


def latest_value(column: str, alias: str, cells: str = "student") -> str:
    """Select ``row_key`` and the latest value of ``column`` as ``alias``."""
    family, qualifier = column.split(":")
    filtered = f"(SELECT * FROM {cells} WHERE family = '{family}' AND qualifier = '{qualifier}')"
    return f"(SELECT row_key, value AS {alias} FROM {newest(filtered)})"


def index_candidates(columns: str, cells: str = "student") -> str:
    """Select ``index_key`` and ``source_key`` for every row that has all the indexed columns."""
    subqueries = [
        latest_value(column, f"v{i}", cells)
        for i, column in enumerate(columns.split(","))
    ]
    key_expr = "".join(f"v{i} || '_' || " for i in range(len(subqueries))) + "row_key"
    joins = "".join(f" JOIN {subquery} USING (row_key)" for subquery in subqueries[1:])
    return f"(SELECT {key_expr} AS index_key, row_key AS source_key FROM {subqueries[0]}{joins})"


def index(columns: str, cells: str = "student") -> str:
    """Select the index entries, keeping the greatest ``source_key`` when index keys collide."""
    return f"""(
        SELECT index_key, max(source_key) AS source_key
        FROM {index_candidates(columns, cells)} GROUP BY index_key)"""


def as_cells(key: str, value: str, ts: int, source: str) -> str:
    return f"""
        SELECT {key} AS row_key, 'f' AS family, 'c' AS qualifier,
               {ts}::BIGINT AS ts, {value} AS value
        FROM {source}"""


DISTINCT_LINES = "(SELECT DISTINCT * FROM text_lines)"
DELIVERED_TOKENS = tokens("text_lines")
DISTINCT_TOKENS = tokens(DISTINCT_LINES)
WORD_COUNTS = f"(SELECT word, count(*) AS cnt FROM {DELIVERED_TOKENS} GROUP BY word)"

REJECTIONS = """(
    SELECT DISTINCT put_id, row_key,
           CASE WHEN coalesce(row_key, '') = '' THEN 'no_row_key'
                WHEN coalesce(len(cells), 0) = 0 THEN 'no_cells'
                WHEN len([c FOR c IN cells IF c.family IN ('information', 'score', 'activity')])
                     < len(cells) THEN 'unknown_family'
                WHEN len([c FOR c IN cells IF c.qualifier IS NULL OR c.value IS NULL]) > 0
                     THEN 'incomplete_cell' END AS reason,
           coalesce(len(cells), 0) AS cell_count
    FROM student_puts WHERE reason IS NOT NULL)"""
