"""Find each document's rarest shingles by corpus frequency, for prefix filtering.

There is about one shingle per word, so shuffling one row per shingle would move several times the
size of the corpus. Shingles are counted in packed arrays instead:

1. Each *block* of documents counts its shingles and hash-partitions the counts into *buckets*.
2. Each bucket sums the partial counts and keeps the shingles that occur more than once.
3. Each block sorts its documents' shared shingles by those totals and extracts the prefixes.

A shingle has one entry per block however many documents contain it, which avoids bucket skew. It
is identified by a *token*: its bucket plus 32 bits of its hash. Hash collisions only overestimate
similarity, so they can add a candidate but never drop one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.llm import batches
from duecare.llm.batches import to_list_array, to_struct_array, find_run_starts
from duecare.llm.corpus import KEY_TYPE, document_key, sanitize_text

SUFFIX_FIELDS = ("suffix0", "suffix1", "suffix2", "suffix3")

_MIN_BLOCK_BYTES = 2**23
_MAX_BLOCK_ROWS = 2**15 - 1
_DOCUMENT_SCHEMA = (
    f"key: {KEY_TYPE}, doc_id: bigint, n_shingles: bigint, fingerprint: binary"
)
# A tag is the document's row index if only one document in the block has the token, and the negated
# document count otherwise. The roster is set on one postings row per block, and lists the block's
# documents and which of them contain each repeated token.
_POSTINGS_SCHEMA = f"""bucket: int, block: bigint, hashes: array<int>, tags: array<smallint>,
    roster: struct<documents: array<struct<{_DOCUMENT_SCHEMA}>>,
                   tokens: array<bigint>, owners: array<smallint>>"""
_SUFFIX_SCHEMA = ", ".join(f"{name}: bigint" for name in SUFFIX_FIELDS)
_PROFILE_SCHEMA = f"{_DOCUMENT_SCHEMA}, prefix: array<struct<token: bigint, position: bigint, {_SUFFIX_SCHEMA}>>"


def build_prefix_profiles(
    docs_df: DataFrame, width: int, threshold: Fraction, block_bytes: int | None = None
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, set ``fingerprint`` and ``prefix``.

    Two shingle sets that meet the Jaccard ``threshold`` share at least one prefix token. Tokens
    unique to one row sort first and are omitted, so most prefixes are empty. Each entry holds its
    position in the sorted set and a 256-bit parity bitmap of the tokens after it. A task holds
    about ``block_bytes`` of text, or the corresponding shingles, in memory at a time.
    """
    texts_df = docs_df.select(
        document_key().alias("key"),
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
    )
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = block_bytes or choose_block_bytes(text_bytes)
    build_postings = partial(
        _iter_block_postings,
        width=width,
        block_bytes=block_bytes,
        buckets=1 + text_bytes // block_bytes,
    )
    return (
        # Sort so that a retried task produces the same blocks.
        texts_df.sortWithinPartitions("key")
        .mapInArrow(build_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_tokens, f"{_POSTINGS_SCHEMA}, totals: array<bigint>")
        .groupBy("block")
        .applyInArrow(
            lambda block: _extract_prefixes(block, threshold), _PROFILE_SCHEMA
        )
    )


def choose_block_bytes(text_bytes: int) -> int:
    """Choose a block size that keeps postings packed: 8 MB up to 0.7 TB of text, 100 MB at 100 TB.

    Every block shuffles one row to every bucket. Scaling blocks with the square root of the corpus
    size keeps that at about one row per 100 bytes of text; a fixed size approaches one per shingle.
    """
    return max(_MIN_BLOCK_BYTES, 10 * math.isqrt(text_bytes))


def split_into_blocks(
    rows: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Group rows into blocks of about ``block_bytes`` of ``text``, ignoring batch boundaries."""
    # A per-row overhead caps the rows per block, so that a row index fits in a tag.
    row_overhead = 1 + block_bytes // _MAX_BLOCK_ROWS

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        byte_offset = 0
        for batch in rows:
            lengths = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + row_overhead
            )
            block_ids = (byte_offset + np.cumsum(lengths) - lengths) // block_bytes
            byte_offset += lengths.sum()
            for start, stop in pairwise(
                [*find_run_starts(block_ids).tolist(), len(batch)]
            ):
                yield block_ids[start], batch[start:stop]

    for _, parts in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.Table.from_batches([part for _, part in parts])


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad after each text so that shingles don't cross text boundaries.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.codes)) + width * words.owners
    padded[positions] = batches.hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    starts = np.cumsum(word_counts + width) - word_counts - width
    stops = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        batches.sorted_distinct(hashes[start:stop])
        for start, stop in zip(starts, stops)
    ]


def _iter_block_postings(
    rows: Iterable[pa.RecordBatch], width: int, block_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    blocks = split_into_blocks(rows, block_bytes)
    for block_id, block in enumerate(
        blocks, start=TaskContext.get().partitionId() << 32
    ):
        yield _build_block_postings(block, block_id, width, buckets)
    batches.release_memory()


def _build_block_postings(
    block: pa.Table, block_id: int, width: int, buckets: int
) -> pa.RecordBatch:
    slices = batches.iter_slices(block["text"].chunks)
    shingle_sets = [
        shingles for texts in slices for shingles in build_shingle_sets(texts, width)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tokens = (np.concatenate(shingle_sets) % np.uint64(buckets << 32)).astype(np.int64)
    order = np.argsort(tokens)
    tokens = tokens[order]
    doc_idx = np.repeat(np.arange(len(shingle_sets), dtype=np.int16), sizes)[order]
    run_starts = find_run_starts(tokens)
    counts = np.diff(run_starts, append=len(tokens))
    tags = np.where(
        counts == 1, doc_idx[run_starts], -np.minimum(counts, _MAX_BLOCK_ROWS)
    )

    is_repeated = np.repeat(counts > 1, counts)
    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    )
    keys = block["key"].combine_chunks()
    doc_ids = block["doc_id"].combine_chunks()
    documents = to_struct_array(
        key=keys, doc_id=doc_ids, n_shingles=sizes, fingerprint=fingerprints
    )
    block_metadata = to_struct_array(
        documents=to_list_array(documents, [len(shingle_sets)]),
        tokens=to_list_array(tokens[is_repeated], [is_repeated.sum()]),
        owners=to_list_array(doc_idx[is_repeated], [is_repeated.sum()]),
    )

    metadata_bucket = xxhash.xxh3_64_intdigest(block_id.to_bytes(8)) % buckets
    bucket_ids, lengths = np.unique(
        np.append(tokens[run_starts] >> 32, metadata_bucket), return_counts=True
    )
    lengths -= bucket_ids == metadata_bucket
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "block": np.full(len(bucket_ids), block_id),
            "hashes": to_list_array(tokens[run_starts].astype(np.int32), lengths),
            "tags": to_list_array(tags.astype(np.int16), lengths),
            "roster": block_metadata.take(
                pa.array(np.zeros_like(bucket_ids), mask=bucket_ids != metadata_bucket)
            ),
        }
    )


def _find_shared_tokens(bucket: pa.Table) -> pa.Table:
    hashes = _flatten_lists(bucket["hashes"])
    tags = _flatten_lists(bucket["tags"])
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, np.maximum(-tags, 1)).astype(np.int64)[codes]
    is_shared = totals > 1
    lengths = np.bincount(
        _list_parent_indices(bucket["hashes"])[is_shared], minlength=len(bucket)
    )
    return pa.table(
        {
            "bucket": bucket["bucket"],
            "block": bucket["block"],
            "hashes": to_list_array(hashes[is_shared], lengths),
            "tags": to_list_array(tags[is_shared], lengths),
            "roster": bucket["roster"],
            "totals": to_list_array(totals[is_shared], lengths),
        }
    )


def _extract_prefixes(block: pa.Table, threshold: Fraction) -> pa.Table:
    block_metadata = block["roster"].drop_null()[0]
    documents = block_metadata["documents"].values
    tokens, totals, doc_idx = _get_shared_tokens_by_document(block, block_metadata)

    sizes = documents.field("n_shingles").to_numpy()
    n_unshared = sizes - np.bincount(doc_idx, minlength=len(sizes))
    max_distance = 1 - threshold
    lengths = np.maximum(
        sizes * max_distance.numerator // max_distance.denominator
        + (sizes > 0)
        - n_unshared,
        0,
    )

    candidate_idx = np.flatnonzero(lengths[doc_idx] > 0)
    order = candidate_idx[
        np.lexsort(
            (tokens[candidate_idx], totals[candidate_idx], doc_idx[candidate_idx])
        )
    ]
    tokens, doc_idx = tokens[order], doc_idx[order]
    counts = np.bincount(doc_idx, minlength=len(sizes))
    stops = np.cumsum(counts)
    ranks = np.arange(len(tokens)) - (stops - counts)[doc_idx]
    prefix_idx = np.flatnonzero(ranks < lengths[doc_idx])

    bits = 1 << (tokens & 63)
    suffixes = {}
    for field_idx, name in enumerate(SUFFIX_FIELDS):
        parity = np.bitwise_xor.accumulate(
            bits * ((tokens >> 6) % len(SUFFIX_FIELDS) == field_idx)
        )
        suffixes[name] = parity[prefix_idx] ^ parity[stops[doc_idx[prefix_idx]] - 1]
    positions = ranks[prefix_idx] + n_unshared[doc_idx[prefix_idx]]
    prefixes = to_list_array(
        to_struct_array(token=tokens[prefix_idx], position=positions, **suffixes),
        lengths,
    )
    return pa.Table.from_struct_array(documents).append_column("prefix", prefixes)


def _get_shared_tokens_by_document(
    block: pa.Table, block_metadata: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token, corpus frequency and document index of each shared shingle in a block."""
    bucket_ids = (
        block["bucket"]
        .to_numpy()
        .astype(np.int64)[_list_parent_indices(block["hashes"])]
    )
    tokens = bucket_ids << 32 | _flatten_lists(block["hashes"]).view(np.uint32)
    totals = _flatten_lists(block["totals"])
    tags = _flatten_lists(block["tags"])
    repeated_tokens = block_metadata["tokens"].values
    is_single_doc = tags >= 0
    repeated_idx = pc.index_in(
        repeated_tokens, pa.array(tokens[~is_single_doc])
    ).to_numpy()
    return (
        np.concatenate([tokens[is_single_doc], repeated_tokens.to_numpy()]),
        np.concatenate([totals[is_single_doc], totals[~is_single_doc][repeated_idx]]),
        np.concatenate(
            [tags[is_single_doc], block_metadata["owners"].values.to_numpy()]
        ),
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
