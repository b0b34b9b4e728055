"""Incrementally scan every version of every path for secrets, using only built-in Spark functions.

Texts are deduplicated by their SHA-256 hash (*blob*), and each rule is identified by a hash of its definition
(*version*). The ledger records the (blob, rule version) pairs already scanned, along with their findings. A run
scans only the missing pairs: new blobs with all rules, and existing blobs with new or changed rules. Findings are
then joined back to every path that references the blob.
"""

import codecs
import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallygraph.llm.frames import (
    BROADCAST_ROWS,
    content_digest,
    merge_spans,
    with_join_hint,
)
from tallygraph.operators.keyed import lookup, filter_by_keys
from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import (
    MaterializedTable,
    materialize,
    measure,
    release_scratch_tables,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The finding spans the whole
    match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
)

_TABLE_SCHEMAS = {
    "scanned": "blob binary, rule_versions array<string>",
    "findings": "blob binary, rule_version string, start bigint, end bigint",
}


def find_secrets(
    versions: DataFrame,
    ledger: Dataset,
    rules: Sequence[Rule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the ``text`` column, update ``ledger``, and return each row's ``path`` columns and ``spans``.

    A span is ``(kind, start, end)`` in code points, with an exclusive end. Spans are sorted by start, then by the
    order of ``rules``; spans of different kinds may overlap. Null or empty text has no spans. Every input row is
    returned, even if its path is null or duplicated. The ledger's ``report`` records how many blobs and pairs were
    scanned. A failed run commits nothing, so the next run rescans its pairs.
    """
    paths = _update_ledger(versions, ledger, rules, path)
    paths_with_spans = lookup(paths, _spans_per_blob(ledger, rules), "blob", "left")
    return paths_with_spans.select("path.*", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    ledger: Dataset,
    rules: Sequence[Rule] = RULES,
    mark: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each merged span of findings in ``text`` with ``mark``, preserving all rows and columns.

    Rows without findings, including those with null text, are unchanged. In redacted rows, ``length_column`` (if
    present) is set to the character length of the redacted text.
    """
    release_scratch_tables(_update_ledger(documents, ledger, rules, ("doc_id",)))
    merged_spans = _spans_per_blob(ledger, rules).select(
        "blob", merge_spans(col("spans")).alias("spans")
    )
    flagged_blobs = measure(merged_spans, spans=F.sum(size("spans")))
    rows = documents.select(struct("*").alias("row"), content_digest().alias("blob"))
    rows = rows.join(
        with_join_hint(flagged_blobs, flagged_blobs.metrics["spans"]), "blob", "left"
    )
    redacted_text = when(
        col("spans").isNotNull(), _replace_spans(col("row.text"), col("spans"), mark)
    )
    overrides = {"text": [col("cleaned")], length_column: [length("cleaned")]}
    columns = (
        coalesce(*overrides.get(name, []), col("row")[name]).alias(name)
        for name in documents.columns
    )
    return rows.withColumn("cleaned", redacted_text).select(*columns)


def _update_ledger(
    versions: DataFrame, ledger: Dataset, rules: Sequence[Rule], path: Sequence[str]
) -> DataFrame:
    """Scan and record the pairs missing from the ledger, and return each row's ``path`` and ``blob``."""
    for name, ddl in _TABLE_SCHEMAS.items():
        ledger.declare(name, ddl)
    hashed_texts = versions.select(
        struct(*path).alias("path"), content_digest().alias("blob"), "text"
    )
    paths = materialize(hashed_texts.drop("text"))

    blobs = _blob_states(paths, ledger, rules)
    if blobs.metrics["pending"]:
        pending_versions = F.filter(
            lit([rule.version for rule in rules]), lambda _, index: col("due")[index]
        )
        scanned = blobs.rows.filter(_is_pending()).select(
            "blob", pending_versions.alias("rule_versions")
        )
        ledger.write(
            append={
                "scanned": scanned,
                "findings": _scan(
                    _select_texts_to_scan(hashed_texts, blobs, rules), rules
                ),
            }
        )
    ledger.commit(
        {
            "blobs_scanned": blobs.metrics["pending"],
            "pairs_scanned": blobs.metrics["pairs"] or 0,
        }
    )
    release_scratch_tables(blobs.rows)
    return paths


def _blob_states(
    paths: DataFrame, ledger: Dataset, rules: Sequence[Rule]
) -> MaterializedTable:
    """Compute the scan state of each ``blob``.

    ``holder`` is the hash of the representative path chosen for scanning, and ``due`` flags the pending rules.
    A blob is ``fresh`` if it has no duplicates and is not yet in the ledger.
    """
    blobs = paths.groupBy("blob").agg(
        F.min(xxhash64("path")).alias("holder"), count("*").alias("paths")
    )
    ledger_entries = filter_by_keys(ledger.read("scanned"), paths, "blob")
    scan_history = ledger_entries.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    due = array(
        *(~coalesce(array_contains("seen", rule.version), lit(False)) for rule in rules)
    )
    is_new_unique = col("seen").isNull() & (col("paths") == 1)
    return measure(
        blobs.join(scan_history, "blob", "left").select(
            "blob", "holder", due.alias("due"), is_new_unique.alias("fresh")
        ),
        pending=count_if(_is_pending()),
        pairs=F.sum(size(array_remove("due", False))),
        not_fresh=count_if(~col("fresh")),
    )


def _is_pending() -> Column:
    return array_contains("due", True)


def _select_texts_to_scan(
    hashed_texts: DataFrame, blobs: MaterializedTable, rules: Sequence[Rule]
) -> DataFrame:
    """Select the rows at each blob's representative path, with their ``due`` flags, which may all be false.

    Avoids shuffling the texts if either of two sets is small enough to broadcast: the blobs that are not ``fresh``
    (typical of an initial run) or the pending blobs (typical of an incremental run). Otherwise the texts are
    shuffled by blob and path, which prevents skew from heavily duplicated blobs.
    """
    num_pending = blobs.metrics["pending"]
    num_not_fresh = blobs.metrics["not_fresh"]
    path_hash = xxhash64("path")
    if num_not_fresh < min(num_pending, BROADCAST_ROWS.read(hashed_texts.sparkSession)):
        joined = hashed_texts.join(
            broadcast(blobs.rows.filter(~col("fresh"))), "blob", "left"
        )
        representatives = joined.filter(
            col("holder").isNull() | (col("holder") == path_hash)
        )
        return representatives.withColumn(
            "due", coalesce("due", lit([True] * len(rules)))
        )
    pending_blobs = replace(
        blobs, rows=blobs.rows.filter(_is_pending()), count=num_pending
    )
    return hashed_texts.withColumn("holder", path_hash).join(
        with_join_hint(pending_blobs), ["blob", "holder"]
    )


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules flagged in ``due`` to each text and return the findings.

    Spark returns matched strings but not their offsets, so each end offset is computed as a running total of the
    match and gap lengths.
    """
    rule_results = [
        when(col("due")[index] & col("text").rlike(rule.pattern), _match_lengths(rule))
        for index, rule in enumerate(rules)
    ]
    hits = texts.select(
        "blob", explode(array_compact(array(*rule_results))).alias("hit")
    )
    # Only rows with the same path and text are scanned twice; deduplicate their matches here.
    matches = hits.select(
        "blob", "hit.rule_version", posexplode("hit.matches").alias("number", "match")
    ).distinct()
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("match.gap") + col("match.length")).over(window)
    )
    start = col("end") - col("match.length")
    return with_offsets.filter(col("match.counts")).select(
        "blob", "rule_version", start.alias("start"), "end"
    )


def _match_lengths(rule: Rule) -> Column:
    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: length(part))

    pattern = lit(rule.pattern)
    groups = regexp_extract_all("text", pattern, rule.group)
    matches = arrays_zip(
        get_lengths(split("text", pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", pattern, 0)).alias("length"),
        transform(groups, lambda group: length(group) >= rule.min_length).alias(
            "counts"
        ),
    )
    return struct(lit(rule.version).alias("rule_version"), matches.alias("matches"))


def _spans_per_blob(ledger: Dataset, rules: Sequence[Rule]) -> DataFrame:
    """Collect the findings of ``rules`` into sorted spans per blob, excluding outdated rule versions."""
    rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rank).alias("kind")
    sorted_spans = sort_array(
        collect_list(struct("start", rank, struct(kind, "start", "end").alias("span")))
    )
    return (
        ledger.read("findings")
        .filter(rank > 0)
        .groupBy("blob")
        .agg(sorted_spans["span"].alias("spans"))
    )


def _replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace each span in ``text`` with ``mark``.

    Slicing UTF-8 by code point scans from the start of the string, so the text is encoded once as fixed-width
    UTF-32 and sliced by byte offset instead.
    """

    def redact(utf32_bytes: Column) -> Column:
        # The decoder strips a leading byte order mark, so prepend one to each segment to preserve any in the text.
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text)))
        return array_join(zip_with(starts, ends, decode_segment), mark)

    return transform(array(encode(text, "UTF-32")), redact)[0]
