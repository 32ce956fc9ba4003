"""DuckDB spellings of the text rules, used by the reference SQL that tests compare against.

Each function returns a SQL expression over a column expression. They mirror the Spark
expressions in :mod:`chartcast.functions.text`; RE2 has no Unicode ``\\s``, so the white
space class is written out.
"""

from __future__ import annotations

# Unicode White_Space, as Java's (?U)\s matches it.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NON_WS = WS.replace("[", "[^", 1)


def strip_ws(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def strip_featuring(e: str, mode: str = "feat") -> str:
    pat = r"(?s)\(feat.*\).*$" if mode == "feat" else r"(?s)\((?:feat|with).*\).*$"
    return strip_ws(f"regexp_replace({e}, '{pat}', '')")


def normalize_title(e: str) -> str:
    straight = f"translate({e}, '‘’´“”–', '''''''\"\"-')"
    words = f"list_filter(regexp_split_to_array({straight}, '{WS}+'), lambda w: w <> '')"
    cap = (
        "CASE WHEN substr(w, 1, 1) = '(' THEN '(' || upper(substr(w, 2, 1)) || lower(substr(w, 3)) "
        "ELSE upper(substr(w, 1, 1)) || lower(substr(w, 2)) END"
    )
    return f"array_to_string(list_transform({words}, lambda w: {cap}), ' ')"


def split_artists(e: str) -> str:
    parts = f"regexp_split_to_array({e}, ' Featuring | & | X |, | Duet With ')"
    return f"list_filter(list_transform({parts}, lambda p: {normalize_title('p')}), lambda a: a <> '')"


def strip_accents(e: str) -> str:
    return f"regexp_replace(strip_accents({e}), '[^\\x00-\\x7F]', '', 'g')"


def clean_post(e: str) -> str:
    links = f"regexp_replace(lower({e}), 'www\\.{NON_WS}+|https?://{NON_WS}+', '', 'g')"
    mentions = f"regexp_replace({links}, '@{NON_WS}+', '', 'g')"
    return f"regexp_replace({mentions}, '#({NON_WS}+)', '\\1', 'g')"


def lower_trim(e: str) -> str:
    return strip_ws(f"lower({e})")


def sql_text(s: str) -> str:
    """Quote a Python string as a SQL literal."""
    return "'" + s.replace("'", "''") + "'"
