"""Text expressions for titles, credits, posts and lyrics.

All rules run as built-in Spark expressions (regular expressions, ``translate`` and
higher-order array functions), so they stay on the JVM and need no Python worker.
Java patterns use ``(?U)`` wherever ``\\s``/``\\S`` appear, so Unicode white space
such as a non-breaking space counts as white space.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- white space ----------------------------------------------------------------------

_EDGE_SPACE = r"(?U)^\s+|(?<!\s)\s+$"


def strip_ws(s: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


# --- catalogue names -------------------------------------------------------------------

# Cut points for featuring notes: '(feat' or '(with' followed later by ')'.
_FEAT_CUT = r"(?s)\(feat.*\).*$"
_FEAT_WITH_CUT = r"(?s)\((?:feat|with).*\).*$"


def strip_featuring(name: Column, mode: str = "feat") -> Column:
    """Title part of a catalogue name, before a '(feat ...)' (or '(with ...)') note.

    Case-sensitive, so '(Feat.' is kept; the remainder is stripped of white space.
    """
    pattern = {"feat": _FEAT_CUT, "feat_with": _FEAT_WITH_CUT}[mode]
    return strip_ws(F.regexp_replace(name, pattern, ""))


@functools.lru_cache(maxsize=1)
def _accent_translation() -> tuple[str, str]:
    """Characters whose canonical decomposition keeps exactly one ASCII character.

    Generated from the Unicode database: each such character maps to that ASCII base
    letter; everything else outside ASCII is deleted afterwards.
    """
    source, target = [], []
    for code in range(0x80, 0x30000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        kept = "".join(c for c in decomposed if ord(c) < 0x80)
        if len(kept) == 1:
            source.append(ch)
            target.append(kept)
    return "".join(source), "".join(target)


def strip_accents(s: Column) -> Column:
    """Canonical decomposition with every non-ASCII character removed: 'Renée' -> 'Renee'."""
    source, target = _accent_translation()
    return F.regexp_replace(F.translate(s, source, target), r"[^\x00-\x7F]", "")


# Typographic quotes and dashes and their plain replacements.
_QUOTES_FROM = "‘’´“”–"
_QUOTES_TO = "'''\"\"-"


def _capitalise_word(w: Column) -> Column:
    return F.when(
        F.substring(w, 1, 1) == "(",
        F.concat(F.lit("("), F.upper(F.substring(w, 2, 1)), F.lower(F.substr(w, F.lit(3)))),
    ).otherwise(F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substr(w, F.lit(2)))))


def normalize_title(s: Column) -> Column:
    """Straighten quotes and dashes, collapse white space and capitalise each word.

    A word starting with '(' has its second character capitalised. The rest of every
    word is lower-cased: "don’t  STOP (live mix)" -> "Don't Stop (Live Mix)".
    """
    straight = F.translate(s, _QUOTES_FROM, _QUOTES_TO)
    words = F.filter(F.split(straight, r"(?U)\s+"), lambda w: w != "")
    return F.array_join(F.transform(words, _capitalise_word), " ")


# Separators between the artists of a chart credit, tried left to right.
CREDIT_SEPARATORS = [" Featuring ", " & ", " X ", ", ", " Duet With "]
_CREDIT_SPLIT = "|".join(CREDIT_SEPARATORS)


def credited_names(credit: Column) -> Column:
    """Artists of a chart credit as they are written there."""
    return F.split(credit, _CREDIT_SPLIT)


def split_artists(credit: Column) -> Column:
    """Artists of a chart credit, each normalised like a title; empty parts are dropped."""
    parts = F.transform(credited_names(credit), normalize_title)
    return F.filter(parts, lambda a: a != "")


def catalog_query(song: Column, credit: Column) -> Column:
    """Catalogue search text: the title and the split artists, or the raw credit for one artist."""
    artists = split_artists(credit)
    return F.when(F.size(artists) >= 2, F.concat_ws(" ", song, F.array_join(artists, " "))).otherwise(
        F.concat_ws(" ", song, credit)
    )


def post_query(song: Column, credit: Column) -> Column:
    """Post search text: the title and the raw credit."""
    return F.concat_ws(" ", song, credit)


def song_key(song: Column, performer: Column) -> Column:
    """Song identifier: title and performer concatenated with no separator."""
    return F.concat(song, performer)


# --- posts ------------------------------------------------------------------------------

_LINKS = r"(?U)www\.\S+|https?://\S+"
_MENTIONS = r"(?U)@\S+"
_HASHTAGS = r"(?U)#(\S+)"


def clean_post(text: Column) -> Column:
    """Lower-case, delete links and @mentions, and unwrap #hashtags, in that order."""
    lowered = F.lower(text)
    no_links = F.regexp_replace(lowered, _LINKS, "")
    no_mentions = F.regexp_replace(no_links, _MENTIONS, "")
    return F.regexp_replace(no_mentions, _HASHTAGS, "$1")


def remove_subject(clean: Column, song: Column, performer: Column) -> Column:
    """Delete the song's title, its performer and hyphens from a cleaned post; strip the rest."""
    no_song = F.replace(clean, F.lower(song), F.lit(""))
    no_performer = F.replace(no_song, F.lower(performer), F.lit(""))
    return strip_ws(F.replace(no_performer, F.lit("-"), F.lit("")))


def subject_tokens(song: Column, performer: Column) -> Column:
    """Lower-cased white-space-separated tokens of a title and a credit, used to find posts."""
    text = F.lower(F.concat_ws(" ", song, performer))
    return F.array_distinct(F.filter(F.split(text, r"(?U)\s+"), lambda t: t != ""))


# --- lyrics ----------------------------------------------------------------------------

_SECTION_MARKER = r"\[[^\[\]\n]*\]"
# Line boundaries: CRLF first, then every single-character line break.
_LINE_BREAKS = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


def strip_section_headers(lyrics: Column) -> Column:
    """Delete bracketed markers such as '[Chorus]' that hold no newline or other bracket."""
    return F.regexp_replace(lyrics, _SECTION_MARKER, "")


def lyric_lines(lyrics: Column) -> Column:
    """Non-empty lines of a text, in order; lines of only spaces are kept."""
    return F.filter(F.split(lyrics, _LINE_BREAKS), lambda line: F.length(line) > 0)


def count_occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal ``needle``; null text counts 0."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return F.coalesce(
        F.floor(removed / F.lit(len(needle))).cast("int"),
        F.lit(0),
    )


def substrings_of_length(text: Column, size: int) -> Column:
    """All substrings of ``text`` with ``size`` characters (the whole text when shorter).

    They grow by one character at a time, side by side, so that the text is read only ``size`` times.
    """
    characters = F.split(text, "")
    pieces = characters
    for start in range(2, size + 1):
        # The last piece finds no further character and becomes null.
        longer = F.zip_with(pieces, F.slice(characters, start, F.length(text)), lambda piece, character: F.concat(piece, character))
        pieces = F.filter(longer, lambda piece: piece.isNotNull())
    return F.when(F.length(text) < size, F.array(text)).otherwise(pieces)


# --- tokens ------------------------------------------------------------------------------


def letter_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower)


def word_tokens(text: Column) -> Column:
    """Maximal runs of letters or apostrophes, lower-cased (the sentiment units' words)."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}']+)"), 1), F.lower)
