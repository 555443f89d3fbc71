"""Find credentials in texts: known forms, and strings whose characters look random."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A match that is too short cannot hide a longer one for these two, so the length is in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# The entropy in bits per character at which a window counts as random, if it holds hexadecimal
# digits only, letters and digits only, or others too. Random windows average about 3.4, 4.0 and 4.1.
HEX_BITS, ALNUM_BITS, OTHER_BITS = 3.0, 3.7, 3.8
# Parts of strings that are never secrets: ids in the form of a UUID, documentation samples, and, between
# separators, words with up to four digits at a time, joined or not, and anything of up to six characters.
HARMLESS = (r"(?<![0-9A-Za-z+])(?:(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
            r"|(?i:[0-9a-z+]*(?:example|sample|placeholder|x{6})[0-9a-z+]*)"
            r"|[0-9A-Za-z]{1,6}|(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|V?[0-9]{1,4}+(?![0-9]))++)(?![0-9A-Za-z+])")
# What is left is no secret either without a digit or without a letter, or as a path or hyphenated words.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[/_=-]*([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))*[/_=-]*$")


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their code-point positions, read off the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), F.char_length)
    pieces = F.arrays_zip(between.alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    listed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(listed, lambda s: s["value"].isNotNull())).otherwise(empty)


def has_random_window(value: Column, window: int = WINDOW) -> Column:
    """Whether the Shannon entropy of any `window` characters in a row reaches the limit of the
    characters in that window. Windows of decimal digits only do not count.

    With counts c, entropy is log2(window) - sum(c log2 c) / window. Counts and sum are carried from
    one window to the next: only those of the entering and the leaving character change. The counts
    are five bits each, twelve to a number, in order of the characters' codes from `+` to `z`.
    """
    weights = F.lit([n * log2(n) if n else 0.0 for n in range(window + 2)])
    units = F.lit([1 << 5 * k for k in range(12)])
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - ord("+"))
    placed = F.transform(codes, lambda c: F.struct(F.floor(c / 12).cast("int").alias("at"), F.get(units, c % 12).alias("unit"), c.alias("code")))
    waiting = F.transform(F.sequence(F.lit(1), F.lit(window)), lambda _: F.lit(None).cast("struct<at:int,unit:bigint,code:int>"))
    moves = F.zip_with(placed, F.slice(F.concat(waiting, placed), F.lit(1), F.size(placed)), lambda i, o: F.struct(i.alias("enters"), o.alias("leaves")))

    def slide(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        count = lambda c: F.call_function("div", F.get(state["counts"], c["at"]), c["unit"]).bitwiseAND(31).cast("int")
        same = F.coalesce(enters["code"] == leaves["code"], F.lit(False))
        full, out = leaves["code"].isNotNull(), count(leaves)
        into = count(enters) - F.when(same, 1).otherwise(0)
        weight = lambda n: F.get(weights, n)
        total = (state["total"] - F.when(full, weight(out) - weight(out - 1)).otherwise(0.0) + weight(into + 1) - weight(into))
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == enters["at"], enters["unit"]).otherwise(0)
                             - F.when(full & (k == leaves["at"]), leaves["unit"]).otherwise(0))
        code = lambda low, high: enters["code"].between(ord(low) - ord("+"), ord(high) - ord("+"))
        # How many characters up to this one are of each class without a break.
        run = lambda name, fits: F.when(fits, state[name] + 1).otherwise(0)
        digits = run("digits", code("0", "9"))
        hexes = run("hexes", code("0", "9") | code("a", "f") | code("A", "F"))
        alnums = run("alnums", code("0", "9") | code("a", "z") | code("A", "Z"))
        limit = F.when(hexes >= window, HEX_BITS).when(alnums >= window, ALNUM_BITS).otherwise(OTHER_BITS)
        seen = state["seen"] + 1
        random = (seen >= window) & (digits < window) & (F.lit(log2(window)) - total / window >= limit)
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"), digits.alias("digits"),
                        hexes.alias("hexes"), alnums.alias("alnums"), (state["random"] | random).alias("random"))

    zero = lambda name: F.lit(0).alias(name)
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), 7).alias("counts"), F.lit(0.0).alias("total"), zero("seen"), zero("digits"),
                     zero("hexes"), zero("alnums"), F.lit(False).alias("random"))
    return F.aggregate(moves, start, slide, lambda s: s["random"])


def _random(value: Column) -> Column:
    def judged(part: Column) -> Column:
        allowed = F.char_length(part) < WINDOW
        for pattern in ALLOWED:
            allowed = allowed | part.rlike(pattern)
        return F.when(allowed, False).otherwise(has_random_window(part))

    return F.exists(F.split(value, HARMLESS), judged)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find secrets in every whole text, without a shuffle.

    Returns one row per input row: `document` (the input row as a struct, so that no column name
    can clash) and `spans`, an array of (kind, start, end, value) ordered by start, then kind.
    Positions count code points from 0; the end is exclusive.

    Kinds: `assign`, a value of 8 or more characters assigned to a name like password or api_key;
    `access`, an access key id; `hex`, 32 or more hexadecimal digits; `entropy`, any other string of
    20 or more characters in which some window reaches the entropy of its own character class, outside
    of parts that the allow-list names, unless one of the other kinds covers part of it. A null text has no spans.
    """
    step = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    step = step.withColumn("text", F.coalesce(F.col("document").getField(text), F.lit("")))
    assign = F.filter(_spans(F.col("text"), ASSIGN, "assign"),
                      lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    step = step.withColumns({"known": F.concat(assign, _spans(F.col("text"), ACCESS, "access"), _spans(F.col("text"), HEX, "hex")),
                             "strings": _spans(F.col("text"), CANDIDATE, "entropy")})
    step = step.withColumn("strings", F.filter("strings", lambda s: _random(s["value"])))
    added = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ranked = F.transform(F.concat("known", added), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    step = step.withColumn("ranked", F.sort_array(ranked))
    return step.select("document", F.transform("ranked", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mask`."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["pieces"], piece)).otherwise(state["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    finish = lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, finish))
