"""DuckDB SQL fragments shared by the reference queries that test the jobs.

The jobs themselves never run SQL text; these fragments spell the same
definitions in DuckDB's dialect (RE2 regular expressions, whose \\s, \\w
and \\b are ASCII-only, so classes are written out).
"""

WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
NOT_WS = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"
WORD = r"[\p{L}\p{N}_]"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def city_key(city: str = "city", state: str = "state") -> str:
    c = f"lower({strip_ws(f'coalesce({city}, {chr(39)}{chr(39)})')})"
    c = f"regexp_replace({c}, '\\.', '', 'g')"
    c = f"regexp_replace({c}, '^saint{WS}+', 'st ')"
    c = f"regexp_replace({c}, '{WS}+', ' ', 'g')"
    c = strip_ws(c)
    title = f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), lambda x: upper(x[1]) || lower(x[2:])), '')"
    return f"({title} || ', ' || coalesce({state}, ''))"


def word_count(text: str = "text") -> str:
    return f"CAST(len(regexp_extract_all({text}, '{NOT_WS}+')) AS BIGINT)"


def parse_time(x: str = "date") -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN TRY_CAST({x} AS TIMESTAMP) END")


def tokens(text: str = "text") -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z]+')"


POS = ["great", "good", "love", "amazing", "best", "delicious",
       "excellent", "perfect", "friendly", "awesome", "wonderful", "fantastic"]
NEG = ["bad", "worst", "terrible", "awful", "rude", "horrible",
       "disgusting", "slow", "dirty", "never", "overpriced", "disappointing"]


def _in_list(words):
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def lex(text: str = "text") -> str:
    tok = tokens(text)
    p = f"len(list_filter({tok}, lambda t: list_contains({_in_list(POS)}, t)))"
    n = f"len(list_filter({tok}, lambda t: list_contains({_in_list(NEG)}, t)))"
    return f"(({p}) - ({n}))::DOUBLE / greatest(({p}) + ({n}), 1)"


def lex_counts(text: str = "text") -> tuple[str, str]:
    tok = tokens(text)
    p = f"len(list_filter({tok}, lambda t: list_contains({_in_list(POS)}, t)))"
    n = f"len(list_filter({tok}, lambda t: list_contains({_in_list(NEG)}, t)))"
    return p, n


def mentions(text: str, words: list[str]) -> str:
    alt = "|".join(words)
    return f"coalesce(regexp_matches({text}, '(^|[^\\p{{L}}\\p{{N}}_])({alt})([^\\p{{L}}\\p{{N}}_]|$)', 'i'), false)"


def category_list(categories: str = "categories") -> str:
    return (f"list_filter(list_transform(string_split(coalesce({categories}, ''), ','), lambda p: {strip_ws('p')}), lambda p: p <> '')")


UNIQUE_REVIEWS = """(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id
    ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
    business_id DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) AS _rn FROM reviews) WHERE _rn = 1)"""
