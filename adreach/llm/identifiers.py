"""Personal identifiers: fixed forms, and others found by the words around them.

Fixed patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers.  They are the seeds of a bootstrap.  The words
beside the seeds are lexical patterns, linked to every identifier-like token
that stands beside the same words.  Scores pass through this graph in rounds:
a pattern is trusted for a kind when nearly all it stands beside is of that
kind, and a token of a loose form (a local phone number, an IPv6 address) is
trusted as far as its best pattern.  Tokens above ``confidence`` are
identifiers wherever they occur.

A text is read once; the graph is made from the few tokens that hold a digit
or an ``@``.  Everything is a built-in expression, and each repeated pattern is
possessive or anchored, so that long runs of one character take linear time.

Defined results: NULL is an empty text without identifiers.  Spans are in
code points, with exclusive ends, listed by kind and then by start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import free_name, let, running
from adreach.session import save

LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
# Words with a digit or an at sign, of any form.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
# Forms that count only beside trusted words.
LOOSE_FORMS = {
    "email": r"^[^@\s]++@[^@\s]+$",
    "ip": r"^(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}$",
    "card": r"^(?:[0-9]-?){12,19}$",
    "phone": r"^(?:[0-9][().\/-]*+){6,11}$",
}
TOKEN_FIELDS = "struct<kind:string,start:int,end:int,hit:string,left:string,right:string>"


@dataclass(frozen=True)
class Bootstrap:
    """Rounds of scoring, and the score from which a token is an identifier."""

    rounds: int = 3
    confidence: float = 0.8


def _hits(text: Column, form: str) -> Column:
    """All matches in order, as (start, end, hit, left, right) with the word before and after each.

    The text is split at its matches; the lengths of the pieces give the positions.
    """
    pair = lambda a, b: F.struct(a.alias("gap"), b.alias("hit"))
    rows = let(F.split(text, form, -1), lambda gaps: F.zip_with(
        F.zip_with(gaps, F.regexp_extract_all(text, F.lit(form), F.lit(0)), pair), F.slice(gaps, F.lit(2), F.size(gaps)),
        lambda row, after: F.struct(row.gap.alias("gap"), row.hit.alias("hit"), after.alias("after"))))

    def add(at: Column, row: Column) -> tuple[Column, Column]:
        start = at + F.char_length(row.gap)
        end = start + F.char_length(row.hit)
        word = lambda side, form: F.lower(F.regexp_extract(side, form, 1))
        return end, F.array(F.struct(
            start.alias("start"), end.alias("end"), row.hit.alias("hit"),
            word(row.gap, r"(?<!\S)(\S++)\s*+$").alias("left"), word(row.after, r"^\s*+(\S++)").alias("right")))

    return running(F.filter(rows, lambda r: r.hit.isNotNull()), F.lit(0), "struct<start:int,end:int,hit:string,left:string,right:string>", add).out


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum is a multiple of ten, every second one doubled from the right."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.char_length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _of_form(kind: str, text: Column) -> Column:
    """The valid matches of a fixed form, with their kind."""
    return F.transform(F.filter(_hits(text, FORMS[kind]), lambda h: _valid(kind, h.hit)), lambda h: F.struct(
        F.lit(kind).alias("kind"), *(h[c].alias(c) for c in ("start", "end", "hit", "left", "right"))))


def _loose_kind(value: Column) -> Column:
    kind = F.lit("other")
    for name in reversed(KINDS):
        kind = F.when(value.rlike(LOOSE_FORMS[name]), name).otherwise(kind)
    return kind


def _apart(tokens: Column, spans: Column) -> Column:
    """The tokens that overlap no span: a walk by start drops those begun inside one, a walk back those that end inside one."""
    mark = lambda start, end, token: F.struct(start.alias("start"), end.alias("end"), token.alias("token"))
    far = F.lit(2**31 - 1)

    def add(at: Column, m: Column) -> tuple[Column, Column]:
        keep = m.token.isNull() | (m.start >= at)
        return F.when(m.token.isNull(), F.greatest(at, m.end)).otherwise(at), F.filter(F.array(m), lambda _: keep)

    marks = F.concat(F.transform(spans, lambda s: mark(s.start, s.end, F.lit(None).cast(TOKEN_FIELDS))),
                     F.transform(tokens, lambda t: mark(t.start, t.end, t)))
    for _ in range(2):
        marks = F.transform(running(F.sort_array(marks), F.lit(0), f"struct<start:int,end:int,token:{TOKEN_FIELDS}>", add).out,
                            lambda m: mark(far - m.end, far - m.start, m.token))
    return F.transform(F.filter(marks, lambda m: m.token.isNotNull()), lambda m: m.token)


def scan_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``spans`` (matches of the fixed forms) and ``tokens`` (identifier-like words apart from them)."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,hit:string,left:string,right:string>>")
    need = {"email": "@", "phone": "+"}
    found = []
    for kind in KINDS:
        there = F.contains(body, F.lit(need[kind])) if kind in need else body.rlike("[0-9]")
        found.append(F.when(there, _of_form(kind, body)).otherwise(none))
    scanned = docs.withColumn("spans", F.concat(*found)).withColumn(
        "tokens", F.when(body.rlike("[0-9@]"), _hits(body, TOKEN)).otherwise(F.array().cast(
            "array<struct<start:int,end:int,hit:string,left:string,right:string>>")))

    def trimmed(t: Column) -> Column:
        before = F.char_length(F.regexp_extract(t.hit, "^[^A-Za-z0-9:(]*", 0))
        after = F.char_length(F.regexp_extract(F.reverse(t.hit), "^[^A-Za-z0-9:]*", 0))
        value = F.substring(t.hit, before + 1, F.char_length(t.hit) - before - after)
        return F.struct(_loose_kind(value).alias("kind"), (t.start + before).alias("start"), (t.end - after).alias("end"),
                        F.lower(value).alias("hit"), t.left.alias("left"), t.right.alias("right"))

    tokens = F.filter(F.transform("tokens", trimmed), lambda t: t.start < t.end)
    return scanned.withColumn("tokens", _apart(tokens, F.col("spans")))


def discover(scanned: DataFrame, row: str, settings: Bootstrap = Bootstrap()) -> DataFrame:
    """``(row, more)``: the spans of tokens that the words around the seeds show to be identifiers.

    ``scanned`` is a saved table from ``scan_identifiers`` with a unique column ``row``.
    """
    mentions = (scanned.select(F.explode(F.concat(
        F.transform("spans", lambda s: F.struct(F.lit(True).alias("seed"), s.alias("m"))),
        F.transform("tokens", lambda t: F.struct(F.lit(False).alias("seed"), t.alias("m"))))).alias("x"))
        .select("x.seed", "x.m.kind", F.col("x.m.hit").alias("value"),
                F.explode(F.array(F.concat(F.lit("< "), "x.m.left"), F.concat(F.lit("> "), "x.m.right"))).alias("pattern"))
        .where(F.char_length("pattern") > 2))
    graph = save(mentions.groupBy("pattern", "kind", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")), "identifiers")
    trusted = None
    for _ in range(settings.rounds):
        score = F.when(F.col("seed"), 1.0).when(F.col("kind") == "other", 0.0)
        scored = graph if trusted is None else graph.join(trusted, ["kind", "value"], "left")
        scored = scored.withColumn("score", score.otherwise(F.lit(0.0) if trusted is None else F.coalesce("trust", F.lit(0.0))))
        weight = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
        others = F.count_if(F.col("kind") == "other")
        sums = scored.groupBy("pattern").agg(*(weight(k).alias(k) for k in KINDS), others.alias("others"))
        total = sum((F.col(k) for k in KINDS), F.col("others") + 1)
        best = (sums.select("pattern", total.alias("total"), F.explode(F.array(*(
            F.struct(F.lit(k).alias("kind"), F.col(k).alias("own")) for k in KINDS))).alias("k"))
            .select("pattern", "k.kind", (F.col("k.own") / F.col("total")).alias("trust")).where("trust >= 0.5"))
        trusted = save(graph.where("not seed and kind != 'other'").join(save(best, "identifiers"), ["pattern", "kind"])
                       .groupBy("kind", "value").agg(F.max("trust").alias("trust")), "identifiers")
    known = trusted.where(F.col("trust") >= settings.confidence).select(F.col("kind").alias("k"), F.col("value").alias("v"))
    tokens = scanned.select(row, F.explode("tokens").alias("t"))
    return (tokens.join(known, (F.col("t.kind") == F.col("k")) & (F.xxhash64("t.hit") == F.col("v")), "left_semi")
            .groupBy(row).agg(F.collect_list(F.struct("t.kind", "t.start", "t.end")).alias("more")))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind and then by start."""
    order = F.sort_array(F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s.kind).alias("k"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def find_identifiers(docs: DataFrame, text: str = "text", settings: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` without its text, with ``base`` (spans of the fixed forms) and ``spans`` (those and the discovered ones).

    Existing columns of these names, and of the name ``tokens``, are replaced.
    """
    row, more = free_name(docs, "_row"), free_name(docs, "_more")
    scanned = save(scan_identifiers(docs, text).drop(text).withColumn(row, F.monotonically_increasing_id()), "identifiers")
    base = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return (scanned.join(discover(scanned, row, settings).withColumnRenamed("more", more), row, "left").withColumn("base", base)
            .withColumn("spans", F.concat("base", F.coalesce(more, F.array().cast("array<struct<kind:string,start:int,end:int>>"))))
            .drop(row, more, "tokens"))


def mask_identifiers(docs: DataFrame, text: str = "text", settings: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Identifiers that overlap give one replacement, named for the first.
    """
    row = free_name(docs, "_row")
    body = free_name(docs, "_text")
    held = F.struct(*(F.col(c) for c in docs.columns)).alias("doc")
    scanned = save(scan_identifiers(docs.select(held, F.col(text).alias(body)), body).drop(body)
                   .withColumn(row, F.monotonically_increasing_id()), "identifiers")
    more = discover(scanned.select(row, "spans", "tokens"), row, settings)
    spans = F.sort_array(F.concat(
        F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))),
        F.transform(F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")),
                    lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))))
    source = F.col(f"doc.{text}")

    def replace(at: Column, span: Column) -> tuple[Column, Column]:
        parts = F.array(F.substring(source, at + 1, span.start - at), F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))
        return F.greatest(at, span.end), F.when(span.start >= at, parts).otherwise(F.array().cast("array<string>"))

    masked = let(running(F.col("cuts"), F.lit(0), "string", replace), lambda s: F.concat(
        F.array_join(s.out, ""), F.substring(source, s.at + 1, F.char_length(source))))
    cut = scanned.join(more, row, "left").select("doc", spans.alias("cuts"))
    return cut.withColumn("masked", F.when(F.size("cuts") > 0, masked).otherwise(source)).select(
        *(F.col("masked").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns))
