"""Finds credentials in texts, also those that only show by what stands near them.

Assignments of passwords and tokens, access identifiers and long hex strings are
reported wherever they stand. Weaker signs (a mixed string, an account name, a
service address that needs a login) are reported only where complementary parts of one credential
occur within reach of each other. That interval join is done as a sweep over
each document's parts in order, so many parts never form all their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import join_by_row, stored
from .text import let

#: Largest distance in characters between the parts of one credential.
REACH = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Part:
    """A kind of credential part: its role, pattern, and for strong kinds what a match must fulfil.

    ``needs`` lists substrings of which a text must hold one before the pattern is
    tried. ``secret`` parts are masked; the others only show whose secret it is.
    """

    kind: str
    role: str
    pattern: str
    strong: bool
    needs: tuple[str, ...] = ()
    secret: bool = True


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12

#: Addresses of databases, queues and file stores, which need a login; ordinary web addresses don't.
_STORES = r"(?:ftp|mysql|postgres(?:ql)?|mongodb(?:\+srv)?|redis|amqps?|s3)://"

PARTS = (
    Part("assign", "secret", ASSIGNMENT, True, (":", "=")),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}", True, ("AKIA",)),
    Part("hex", "secret", r"[0-9a-f]{16,}", True),
    Part("credential", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", False),
    Part("identifier", "identifier", r"""(?i:client|key|account|user)_?(?i:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{4,}""", False, (":", "="), False),
    Part("endpoint", "endpoint", rf"""(?:{_STORES}|(?:https?|wss?)://(?:[A-Za-z0-9-]+\.)*(?:api|auth|login|oauth|sso|vault)[0-9]*\.)[^\x00-\x20"'<>]*""", False, ("://",), False),
    Part("login", "secret", r"""[a-z][a-z0-9+.-]*://[^\x00-\x20"'<>:/@]*:[^\x00-\x20"'<>/@]+@[^\x00-\x20"'<>]+""", False, ("://",)),
)
_MATCHES = "array<struct<kind:int,nth:int,gap:int,length:int,valid:boolean>>"


def _matches(text: Column, index: int, part: Part) -> Column:
    """Every match of one kind with its length and the gap to the match before it, in characters."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    valid = (lambda m: F.length(F.regexp_extract(m, part.pattern, 2)) >= MIN_ASSIGNED) if part.pattern == ASSIGNMENT else (lambda m: F.lit(True))

    def measured(matches: Column) -> Column:
        gaps = let(F.split(text, part.pattern, -1), lambda g: F.transform(matches, lambda m, i: F.struct(
            F.lit(index).alias("kind"), i.alias("nth"), F.length(F.get(g, i)).alias("gap"), F.length(m).alias("length"), valid(m).alias("valid"),
        )))
        return F.when(F.size(matches) > 0, gaps)

    possible = F.lit(not part.needs)
    for needed in part.needs:
        possible = possible | F.contains(text, F.lit(needed))
    return F.coalesce(F.when(possible, let(found, measured)), F.array()).cast(_MATCHES)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """Per document row: its id, text hash and ``spans`` (start, order, stop, kind) sorted by start and kind.

    Positions count characters from 0, stops are exclusive. Null and empty texts
    have no spans, repeated rows stay apart, other columns are ignored.
    """
    parts = F.concat(*[_matches(F.col(text), i, p) for i, p in enumerate(PARTS)])
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("key_text"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(parts, F.array().cast(_MATCHES)).alias("parts"),
    ).select("doc_id", "key_text", "row", F.explode_outer("parts").alias("part")).select("doc_id", "key_text", "row", "part.*")

    stop = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("nth")).cast("int")
    placed = rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("length"))
    placed = placed.withColumn("kind", F.when(F.col("valid"), F.col("kind"))).drop("nth", "gap", "valid", "length")

    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    of_role = lambda role: F.col("kind").isin([i for i, p in enumerate(PARTS) if p.role == role])
    strong = F.col("kind").isin([i for i, p in enumerate(PARTS) if p.strong])

    near, swept = {}, placed
    for role in ("secret", "identifier", "endpoint"):
        swept = swept.withColumn(f"{role}_before", F.max(F.when(of_role(role), F.col("stop"))).over(before))
        swept = swept.withColumn(f"{role}_after", F.min(F.when(of_role(role), F.col("start"))).over(after))
        near[role] = F.coalesce(F.col("start") - F.col(f"{role}_before") <= reach, F.lit(False)) | F.coalesce(
            F.col(f"{role}_after") - F.col("stop") <= reach, F.lit(False)
        )
    swept = swept.withColumn("strong_before", F.max(F.when(strong, F.col("stop"))).over(before))
    swept = swept.withColumn("strong_after", F.min(F.when(strong, F.col("start"))).over(after))
    free = F.coalesce(F.col("strong_before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("strong_after") >= F.col("stop"), F.lit(True))
    whole = F.col("kind") == [p.kind for p in PARTS].index("login")
    complemented = F.when(of_role("secret"), whole | near["identifier"] | near["endpoint"]).otherwise(near["secret"])

    kind = F.element_at(F.array(*[F.lit(p.kind) for p in PARTS]), F.col("kind") + 1)
    span = F.when(F.col("kind").isNotNull() & (strong | (free & complemented)), F.struct("start", F.col("kind").alias("order"), "stop", kind.alias("kind")))
    return swept.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("key_text").alias("key_text"), F.sort_array(F.collect_list(span)).alias("spans")
    ).drop("row")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping spans replaced by one mask."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))
    add = lambda a, s: F.struct(
        F.when(s["start"] >= a["upto"], F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(MASK)))
        .otherwise(a["done"]).alias("done"),
        F.greatest(a["upto"], s["stop"]).alias("upto"),
    )
    return F.aggregate(spans, begin, add, lambda a: F.concat(a["done"], F.substring(text, a["upto"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows of ``docs`` with secrets in ``text`` masked and ``length``, where present, brought up to date.

    Account names and addresses beside a secret stay, unless an address holds the
    password itself. Null and empty texts and all other columns stay as they are;
    repeated rows are each masked.
    """
    hidden = F.filter("spans", lambda s: s["kind"].isin([p.kind for p in PARTS if p.secret]))
    found = find_secrets(docs, doc_id, text).withColumn("spans", hidden).where(F.size("spans") > 0)
    spans = stored(found.select(F.col("doc_id").alias("key_id"), "key_text", "spans").dropDuplicates(["key_id", "key_text"]), "secret-spans")
    joined = join_by_row(docs, spans, doc_id, text, "left")
    hit = F.col("other.spans").isNotNull()
    clean = F.when(hit, _masked(F.col(f"docs.`{text}`"), F.col("other.spans"))).otherwise(F.col(f"docs.`{text}`"))
    columns = []
    for name, kind in docs.dtypes:
        column = F.col(f"docs.`{name}`")
        if name == text:
            column = clean
        elif name == length:
            column = F.when(hit, F.length(clean).cast(kind)).otherwise(column)
        columns.append(column.alias(name))
    return joined.select(*columns)
