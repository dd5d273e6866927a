"""Secret scanning with multipart credential linking, in native columns only.

Three kinds of span are secrets by themselves: values assigned to a telling name, access
identifiers, and long hexadecimal strings.  Three weaker kinds (bare key-like tokens, login
names, endpoint addresses) occur in harmless text as well.  They are reported only when a
complementary part of a credential stands near them, apart from them: an id within a link
doesn't vouch for that link.  The interval join is a sweep over the sorted borders of all parts
of a text, which gives every weak candidate the nearest part of each role before and after
it; a text full of parts yields no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import stored
from vigil.operators.sizing import fits_broadcast

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LOGIN = r"""(?i:\b(?:user(?:_?name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+@_.-]+)"""
#: Kind, pattern, part that it plays, least length of group 1 (0: no group).
STRONG = [
    ("assign", ASSIGNMENT, "secret", 8),
    ("access", r"AKIA[A-Z0-9]{12,}", "identifier", 0),
    ("hex", r"[0-9a-f]{32,}", "secret", 0),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9+/=])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", 0),
    ("login", LOGIN, "identifier", 3),
    ("endpoint", r"""\b[a-z][a-z0-9+]{1,11}://[^\s"'<>]+""", "endpoint", 0),
]
ORDER = [kind for kind, *_ in STRONG + WEAK]
ROLES = {kind: role for kind, _, role, _ in STRONG + WEAK}
#: A weak candidate needs a part of one of these roles near it.
NEEDS = {"key": ["identifier", "endpoint"], "login": ["secret"], "endpoint": ["secret"]}
#: Code points between the starts of two parts of one credential, at most.
SCOPE = 300
#: What stands in for a secret in a cleaned text.
MASK = "[secret]"

#: Matches that are gathered at a time; the time for a text grows with its matches, not with their square.
GROUP = 64

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _groups(items: Column) -> Column:
    """``items`` in arrays of up to ``GROUP``."""
    last = lambda held: F.floor((F.greatest(F.size(held), F.lit(1)) - 1) / GROUP).cast("int")
    # The array of one element makes Spark work out the items once, not once for each group.
    return F.transform(F.array(items), lambda held: F.transform(F.sequence(F.lit(0), last(held)), lambda k: F.slice(held, k * GROUP + 1, GROUP)))[0]


def _spans(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Spans of all matches in code points, from the matches and the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"))
    empty = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(ORDER.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        enough = F.length(F.regexp_extract(pair["match"], pattern, 1)) >= least if least else F.lit(True)
        return F.struct(end.alias("at"), F.when(enough, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def add_group(state: Column, group: Column) -> Column:
        return F.aggregate(group, F.struct(state["at"].alias("at"), empty.alias("found")), add, lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["found"], F.array(new["found"])).alias("found")))

    none = F.array().cast(f"array<array<{SPAN}>>")
    found = F.aggregate(_groups(pairs), F.struct(F.lit(0).alias("at"), none.alias("found")), add_group, lambda state: F.flatten(state["found"]))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _linked(texts: DataFrame) -> DataFrame:
    """``key, linked``: the weak spans of each text that have a complementary part near them."""
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("span.kind")]
    parts = texts.select("key", F.explode(F.concat("strong", "weak")).alias("span")).withColumn("role", role)
    weak = parts.where(F.col("span.kind").isin(*NEEDS)).drop("role")
    start, none = F.col("span.start"), F.lit(None).cast("string")

    def sweep(part_border: str, weak_border: str, ahead: bool) -> DataFrame:
        """Weak spans with a part of a role that they need, on one side of them."""
        borders = (parts.select("key", F.col(f"span.{part_border}").alias("at"), "span", "role")
                   .union(weak.select("key", F.col(f"span.{weak_border}").alias("at"), "span", none.alias("role"))))
        so_far = (Window.partitionBy("key").orderBy(F.desc("at") if ahead else F.asc("at"), F.desc_nulls_last("role"))
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        nearest = {r: (F.min if ahead else F.max)(F.when(F.col("role") == r, start)).over(so_far).alias(r) for r in set(ROLES.values())}
        met = F.lit(False)
        for kind, roles in NEEDS.items():
            for needed in roles:
                met = met | ((F.col("span.kind") == kind) & F.coalesce(F.abs(F.col(needed) - start) <= SCOPE, F.lit(False)))
        return borders.select("key", "span", "role", *nearest.values()).where(F.col("role").isNull() & met).select("key", "span")

    # Ahead, a part begins where the candidate ends or later; behind, it ends where the candidate begins or earlier.
    together = sweep("start", "end", True).union(sweep("end", "start", False))
    return together.groupBy("key").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``key`` (digest of the text) and ``spans``.

    Spans are ``(start, rank, kind, end)`` in code points, the end exclusive, sorted by start and
    kind; spans of different kinds may overlap.  Null and empty texts have none, equal
    texts have equal spans, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gather = lambda kinds: F.concat(*(_spans(text, kind, pattern, least) for kind, pattern, _, least in kinds))
    scanned = stored(docs.select(F.col(id_col), F.unhex(F.md5(text)).alias("key"), gather(STRONG).alias("strong"),
                                 gather(WEAK).alias("weak")), "secrets")
    suspects = scanned.where("size(weak) > 0 AND size(strong) + size(weak) > 1")
    linked = _linked(suspects.groupBy("key").agg(F.first("strong").alias("strong"), F.first("weak").alias("weak")))
    others = scanned.where("NOT (size(weak) > 0 AND size(strong) + size(weak) > 1)").select(id_col, "key", "strong")
    joined = suspects.join(linked, "key", "left").select(
        id_col, "key", F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))).alias("strong"))
    return others.union(joined).select(id_col, "key", F.array_sort("strong").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret span of ``text_col`` replaced by a mark; all rows stay.

    Overlapping spans become one mark.  Texts without secrets, null ones included, are unchanged.
    """
    found = stored(find_secrets(docs, id_col, text_col).where("size(spans) > 0")
                   .groupBy("key").agg(F.first("spans").alias("spans")), "found")
    found = found.select(F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    text = F.col(text_col)

    def mask_group(state: Column, group: Column) -> Column:
        base = state["at"]
        last = F.greatest(base, F.array_max(F.transform(group, lambda span: span["end"])))

        def cut(part: Column) -> Column:
            def add(inner: Column, span: Column) -> Column:
                piece = F.concat(inner["out"], F.substring(part, inner["at"] - base + 1, span["start"] - inner["at"]), F.lit(MASK))
                return F.struct(F.greatest(inner["at"], span["end"]).alias("at"),
                                F.when(span["start"] < inner["at"], inner["out"]).otherwise(piece).alias("out"))
            return F.aggregate(group, F.struct(base.alias("at"), F.lit("").alias("out")), add, lambda inner: F.struct(
                inner["at"].alias("at"), F.concat(state["out"], F.array(inner["out"])).alias("out")))

        return F.transform(F.array(F.substring(text, base + 1, last - base)), cut)[0]

    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    masked = F.aggregate(_groups(F.col("__spans")), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), mask_group, rest)
    joined = docs.join(F.broadcast(found) if fits_broadcast(found) else found,
                       F.unhex(F.md5(F.coalesce(text, F.lit("")))) == F.col("__key"), "left")
    clean = F.when(F.col("__spans").isNull(), text).otherwise(masked)
    return joined.select(*(clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
