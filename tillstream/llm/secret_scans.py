"""Credential scanning for documents using a trigram index.

Each rule's regex is converted to a Boolean trigram query. Intersecting posting lists yields a few candidate documents,
and the regex runs only on those. A rule with no required trigrams falls back to a full scan.

The index is split into document segments, so posting lists do not grow with the corpus. `scan_secrets` indexes and
searches each segment in the task that reads it. `build_index` instead keeps all postings, to support future rules.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tillstream.llm.arrays import build_list_array, map_slices, iter_text_slices
from tillstream.llm.documents import doc_id, stored, text
from tillstream.llm.trigrams import (
    NUM_TRIGRAMS,
    TrigramQuery,
    build_postings,
    build_trigram_query,
)

_FINDINGS_SCHEMA = """doc_id bigint,
    spans array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, secret_end: bigint>>"""


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost, non-overlapping matches of `pattern`, with the secret in capture group `group`.

    Matches whose secret is shorter than `shortest` are dropped. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer\x20++([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and matched `spans`, sorted by start offset and then by rule order.

    A span holds the rule's `kind`, the `start` and `end` of the match, and the `secret_start` and `secret_end` of the
    part to redact. Offsets are in code points and ends are exclusive. Spans of different kinds may overlap. Null or
    empty text yields no spans. Reads the text once and requires no shuffle.
    """
    queries = _build_index_queries(rules)
    trigrams = _collect_trigrams(queries)

    def scan_segment(batch: pa.RecordBatch) -> dict:
        trigram_mask = np.zeros(NUM_TRIGRAMS, bool)
        trigram_mask[trigrams] = True
        postings = build_postings(batch["text"], trigram_mask)
        return _verify_candidates(
            batch,
            rules,
            {rule_idx: query.search(postings) for rule_idx, query in queries.items()},
        )

    return map_slices(docs.select(doc_id(), text()), scan_segment, _FINDINGS_SCHEMA)


def build_index(docs: DataFrame) -> DataFrame:
    """Build a full trigram index (`segment`, `trigram`, `doc_ids`) to persist. Rows with null IDs are excluded."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, batch in enumerate(
            iter_text_slices(batches), start=TaskContext.get().partitionId() << 32
        ):
            if postings := build_postings(batch["text"]):
                posting_lists = list(postings.values())
                doc_ids = build_list_array(
                    np.array(list(map(len, posting_lists))),
                    batch["doc_id"].take(np.concatenate(posting_lists)),
                )
                yield pa.record_batch(
                    {
                        "segment": [segment] * len(posting_lists),
                        "trigram": list(postings),
                        "doc_ids": doc_ids,
                    }
                )

    docs_with_id = docs.select(doc_id(), text()).filter("doc_id IS NOT NULL")
    return docs_with_id.mapInArrow(
        index_partition, "segment bigint, trigram bigint, doc_ids array<bigint>"
    )


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each candidate's `doc_id` and `rule_numbers`, the indices of the `rules` that may match it.

    Only postings for the rules' trigrams are shuffled. Rules with no required trigrams are ignored.
    """
    queries = _build_index_queries(rules)

    def search_segment(segment: pa.Table) -> pa.Table:
        postings = dict(
            zip(segment["trigram"].to_pylist(), segment["doc_ids"].to_numpy())
        )
        hits = [
            (candidate_id, rule_idx)
            for rule_idx, query in queries.items()
            for candidate_id in query.search(postings)
        ]
        doc_ids, rule_indices = np.array(hits, np.int64).reshape(-1, 2).T
        return pa.table({"doc_id": doc_ids, "rule_number": rule_indices})

    segments = index.filter(col("trigram").isin(_collect_trigrams(queries))).groupBy(
        "segment"
    )
    hits = segments.applyInArrow(search_segment, "doc_id bigint, rule_number bigint")
    return hits.groupBy("doc_id").agg(collect_set("rule_number").alias("rule_numbers"))


def scan_with_index(
    docs: DataFrame, index: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return the same result as `scan_secrets` using a prebuilt index of `docs`. Rows with null IDs get a full scan."""
    indexed_rules = list(_build_index_queries(rules))

    def verify_slice(batch: pa.RecordBatch) -> dict:
        candidates = {rule_idx: [] for rule_idx in indexed_rules}
        for row, (row_doc_id, rule_indices) in enumerate(
            zip(batch["doc_id"].to_pylist(), batch["rule_numbers"].to_pylist())
        ):
            for rule_idx in indexed_rules if row_doc_id is None else rule_indices or ():
                candidates[rule_idx].append(row)
        return _verify_candidates(batch, rules, candidates)

    docs_with_rules = docs.select(doc_id(), text()).join(
        stored(search_index(index, rules)), "doc_id", "left"
    )
    return map_slices(docs_with_rules, verify_slice, _FINDINGS_SCHEMA)


def _build_index_queries(rules: Sequence[SecretRule]) -> dict[int, TrigramQuery]:
    """Build a query for each rule that has required trigrams, keyed by rule index."""
    queries = (build_trigram_query(rule.pattern) for rule in rules)
    return {
        rule_idx: query
        for rule_idx, query in enumerate(queries)
        if not query.is_trivial
    }


def _collect_trigrams(queries: Mapping[int, TrigramQuery]) -> list[int]:
    return sorted(set().union(*(query.trigrams() for query in queries.values())))


def _verify_candidates(
    batch: pa.RecordBatch,
    rules: Sequence[SecretRule],
    candidates: Mapping[int, Iterable[int]],
) -> dict:
    """Run each rule over its candidate rows, or over all rows if `candidates` has no entry for it."""
    texts = batch["text"].to_pylist()
    spans = [[] for _ in texts]
    for rule_idx, rule in enumerate(rules):
        regex = re.compile(rule.pattern, re.ASCII)
        for row in candidates.get(rule_idx, range(len(texts))):
            for match in regex.finditer(texts[row]):
                start, end = match.span(rule.group)
                if end - start >= rule.shortest:
                    spans[row].append((rule.kind, *match.span(), start, end))
    return {
        "doc_id": batch["doc_id"],
        "spans": [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
    }
