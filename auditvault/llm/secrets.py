"""Finding credentials in texts, weak ones only where their parts stand together.

Three patterns find what is a credential by itself.  Long random-looking words, account names and
endpoints are mere candidates: they are reported only if a secret and one of the others stand within
the same scope of a document, which an interval join over scope-sized buckets decides.

Everything is built-in functions.  Defined results: NULL texts have no spans; repeated rows each get
their own; positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.llm.columns import let
from auditvault.session import saved

_VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kind, pattern, the group that is measured, and its least length.
BASE = (
    ("assign", rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Candidates: a secret counts beside an account or an endpoint, and these count beside a secret.
WEAK = (
    ("secret", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/=_-]{32})(?=[A-Za-z+/=_-]*[0-9])(?=[a-z0-9+/=_-]*[A-Z])[A-Za-z0-9+/=_-]{32,}", 0, 32),
    ("account", rf"(?i)\b(client_?id|account_?id|access_?key_?id|user_?name)[\"']?\x20*[:=]\x20*[\"']?({_VALUE})", 2, 3),
    ("endpoint", r"(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mongodb|redis|amqp)://[^\s\"'<>]+", 0, 10),
)
#: Greatest distance between the starts of parts that belong together, in characters.
SCOPE = 400
_CHUNK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _running(values: Column) -> Column:
    """Sum of the elements before each one; worked out in chunks, so long arrays cost little more than short ones."""
    within = lambda chunk, base: F.transform(chunk, lambda _, i: base + _sum(F.slice(chunk, 1, i)))
    together = lambda chunks: let(
        F.transform(chunks, _sum), lambda sums: F.flatten(F.transform(chunks, lambda chunk, c: let(_sum(F.slice(sums, 1, c)), lambda base: within(chunk, base))))
    )
    numbers = lambda own: F.sequence(F.lit(0), F.floor(F.size(own) / _CHUNK).cast("int"))
    return let(values, lambda own: let(F.transform(numbers(own), lambda c: F.slice(own, c * _CHUNK + 1, _CHUNK)), together))


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, end, kind) of a pattern's matches whose `group` has at least `least` characters."""
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), lengths(0).alias("size"), lengths(group).alias("n"))
    # the last gap follows the last match
    found = F.filter(found, lambda m: m["size"].isNotNull())
    place = lambda all_, before: F.zip_with(all_, before, lambda m, b: F.struct(m["n"].alias("n"), _span(b + m["gap"], m["size"], kind).alias("span")))
    spans = let(found, lambda m: place(m, _running(F.transform(m, lambda x: x["gap"] + x["size"]))))
    good = F.transform(F.filter(spans, lambda s: s["n"] >= least), lambda s: s["span"])
    return F.when(text.rlike(pattern), good).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string>>"))


def _span(start: Column, size: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), (start + size).alias("end"), F.lit(kind).alias("kind"))


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Of rows (item, start, end, kind), those candidates that have their complement within the scope."""
    secrets = parts.where("kind = 'secret'").withColumn("bucket", F.floor(F.col("start") / scope))
    others = parts.where("kind <> 'secret'").withColumn("bucket", F.explode(F.array(*(F.floor(F.col("start") / scope) + d for d in (-1, 0, 1)))))
    pairs = secrets.alias("s").join(others.alias("o"), ["item", "bucket"]).where(F.abs(F.col("s.start") - F.col("o.start")) <= scope)
    both = F.explode(F.array(*(F.struct(*(F.col(f"{x}.{c}") for c in ("start", "end", "kind"))) for x in "so")))
    return pairs.select("item", both.alias("span")).distinct()


def scan(docs: DataFrame, *keep: str, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """For each document, the columns `keep`, `base` and `spans`: arrays of (start, end, kind) in order of start."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rank = {kind: i for i, (kind, *_) in enumerate(BASE + WEAK)}
    docs = docs.select(*keep, whole.alias("__text")).select(
        *keep,
        F.monotonically_increasing_id().alias("__item"),
        F.concat(*(matches(F.col("__text"), *p) for p in BASE)).alias("__base"),
        # nothing is linked without a secret, so only texts with one are searched for the other parts
        F.when(F.col("__text").rlike(WEAK[0][1]), F.concat(*(matches(F.col("__text"), *p) for p in WEAK))).alias("__weak"),
    )
    docs = saved(docs)
    span = lambda c: F.explode(F.transform(c, lambda s: s))
    access = F.transform(F.filter("__base", lambda s: s["kind"] == "access"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("access").alias("kind")))
    parts = docs.where(F.size("__weak") > 0).select(F.col("__item").alias("item"), span(F.concat("__weak", access)).alias("span")).select("item", "span.*")
    added = linked(parts, scope).where("span.kind <> 'access'").groupBy(F.col("item").alias("__item")).agg(F.collect_list("span").alias("__added"))
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    key = lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    in_order = lambda c: F.transform(F.sort_array(F.transform(c, key)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    docs = docs.join(added, "__item", "left")
    every = F.when(F.col("__added").isNull(), F.col("__base")).otherwise(F.concat("__base", "__added"))
    return docs.select(*keep, in_order(F.col("__base")).alias("base"), in_order(every).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mask`, overlapping spans by one; `spans` are in order of start."""
    text = F.coalesce(text, F.lit(""))
    merge = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"])))).alias("out"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    end = lambda done: F.array_join(F.concat(done["out"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), mask)
    return F.aggregate(spans, start, merge, end)
