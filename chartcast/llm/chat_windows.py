"""Formatting conversations as training text, in windows of a token budget.

A turn is written as ``<turn role>text</turn>`` and a newline. Angle brackets and backslashes
inside roles and texts are escaped, so no text can pass for a turn's mark, and reading the
output back restores every text exactly.

A conversation beyond the budget is cut between turns: running totals of the turns' tokens
choose how many fit. Each later window repeats the system turn and as many of the last turns
before it as fit, as context. The loss mask covers the assistant's texts, but not repeated ones, so that
each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcast.llm.tables import let

BUDGET = 1024
# Share of the budget that new turns leave to repeated ones.
HISTORY_SHARE = 0.25
TRAINED_ROLE = "assistant"

# Replaced in this order, and restored in the reverse order. No replacement holds a bracket.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
TAIL = "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def head(role: Column) -> Column:
    return F.concat(F.lit("<turn "), escaped(role), F.lit(">"))


def written(role: Column, text: Column) -> Column:
    """A turn as it stands in a window."""
    return F.concat(head(role), escaped(text), F.lit(TAIL))


def window_starts(turns: Column, budget: int) -> Column:
    """Positions of the turns that open a window: those with which the running total would exceed the budget."""
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("used"), F.array(F.lit(0)).alias("starts")),
        lambda seen, turn: let(
            F.struct(seen.alias("s"), ((seen["at"] > 0) & (seen["used"] + turn["tokens"] > budget)).alias("opens")),
            lambda x: F.struct(
                (x["s"]["at"] + 1).alias("at"),
                (F.when(x["opens"], F.lit(0)).otherwise(x["s"]["used"]) + turn["tokens"]).alias("used"),
                F.when(x["opens"], F.concat(x["s"]["starts"], F.array(x["s"]["at"]))).otherwise(x["s"]["starts"]).alias("starts"),
            ),
        ),
        lambda seen: seen["starts"],
    )


def formatted_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """One row for each window of each conversation, from rows ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``n_repeated`` (leading turns that an
    earlier window holds already) and ``loss_spans`` (structs ``start, end`` in characters).

    The column ``tokens``, if there is one, holds how many tokens each turn takes as ``written``. Without
    it, or where it is null, a turn counts with its UTF-8 bytes: a byte-level tokenizer never makes more tokens,
    so windows keep the budget, but do not use all of it.

    Null roles and texts are empty. Turns of equal number follow each other by role and text, and
    repeated rows stay; turns without a number come last. New turns take at most the budget less the share for history and the
    system turn; a single longer turn may take more, as turns are never cut. Repeated turns fill what is left,
    so a window exceeds the budget only if one new turn does so beside the system turn.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    most = F.octet_length(written(role, text))
    tokens = F.greatest(F.coalesce("tokens", most), F.lit(1)) if "tokens" in turns.columns else most
    turn = F.struct(
        F.isnull("turn").alias("last"), F.col("turn"), role.alias("role"), text.alias("text"), tokens.cast("long").alias("tokens")
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    system = F.when(F.get("turns", F.lit(0))["role"] == "system", F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0))
    history = int(budget * HISTORY_SHARE)
    whole_room = F.lit(budget) - F.coalesce(F.get("_system", F.lit(0))["tokens"], F.lit(0))
    room = F.greatest(F.lit(1), whole_room - history)
    cut = whole.withColumn("_system", system).withColumn("_starts", window_starts(F.col("turns"), room))

    def last_fitting(turns: Column, room: Column) -> Column:
        """How many of the last ``turns`` take no more than ``room`` together."""
        return F.aggregate(
            F.reverse(turns), F.struct(room.cast("long").alias("left"), F.lit(0).alias("n")),
            lambda seen, t: F.struct((seen["left"] - t["tokens"]).alias("left"), (seen["n"] + (seen["left"] >= t["tokens"]).cast("int")).alias("n")),
            lambda seen: seen["n"],
        )

    def window(start: Column, n: Column) -> Column:
        # Every turn takes a token at least, so no more turns than the budget can fit.
        first = F.greatest(F.size("_system"), start - budget)
        end = F.coalesce(F.get("_starts", n + 1), F.size("turns"))
        earlier, new = F.slice("turns", first + 1, F.greatest(F.lit(0), start - first)), F.slice("turns", start + 1, end - start)
        left = F.aggregate(new, whole_room.cast("long"), lambda rest, t: rest - t["tokens"])
        before = let(last_fitting(earlier, left), lambda fitting: F.slice("turns", start - fitting + 1, fitting))
        return F.struct(n.alias("window"), before.alias("_before"), new.alias("_new"))

    # Each window takes its own turns along, so that a long conversation is not copied into every one.
    each = cut.select("conv_id", "_system", F.explode(F.transform("_starts", window)).alias("_w")).select("conv_id", "_system", "_w.*")
    repeated = F.concat("_system", "_before")
    windows = each.withColumn("_repeated", F.when(F.col("window") == 0, F.slice("_new", 1, 0)).otherwise(repeated))
    parts = F.transform(F.concat("_repeated", "_new"), lambda t, n: F.struct(
        head(t["role"]).alias("head"), escaped(t["text"]).alias("body"),
        ((t["role"] == TRAINED_ROLE) & (n >= F.size("_repeated"))).alias("trained"),
    ))
    lines = windows.select("conv_id", "window", F.size("_repeated").alias("n_repeated"), parts.alias("_lines"))
    spans = F.aggregate(
        "_lines",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans")),
        lambda seen, line: F.struct(
            (seen["at"] + F.length(line["head"]) + F.length(line["body"]) + len(TAIL)).alias("at"),
            F.when(line["trained"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(line["head"])).alias("start"), (seen["at"] + F.length(line["head"]) + F.length(line["body"])).alias("end"),
            )))).otherwise(seen["spans"]).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    formatted = F.array_join(F.transform("_lines", lambda line: F.concat(line["head"], line["body"], F.lit(TAIL))), "")
    return lines.select("conv_id", "window", formatted.alias("formatted"), "n_repeated", spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted window, as structs ``role, text``."""
    lines = F.filter(F.split(formatted, TAIL), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(
        unescaped(F.substring_index(F.substring(line, len("<turn ") + 1, F.length(line)), ">", 1)).alias("role"),
        unescaped(F.substring_index(line, ">", -1)).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and digest the turns and the text under the loss mask."""
    windows = formatted_windows(turns).select(
        "conv_id", "window", F.length("formatted").cast("long").alias("chars"),
        F.slice(read_back(F.col("formatted")), F.col("n_repeated") + 1, F.length("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "").alias("learned"),
    )
    parts = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "chars", "turns", "learned"))).alias("w"))
    said = F.flatten(F.transform("w", lambda w: w["turns"]))
    whole = parts.select(
        "conv_id", said.alias("turns"), F.array_join(F.transform("w", lambda w: w["learned"]), "").alias("learned"),
        F.aggregate("w", F.lit(0).cast("long"), lambda total, w: total + w["chars"]).alias("formatted_chars"),
    )
    transcript = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
