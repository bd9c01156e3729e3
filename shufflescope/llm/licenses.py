"""Detect licence notices in documents using an exact containment join between text blocks and templates.

Tokens are word bigrams. A block matches a template if the fraction of the template's distinct tokens that it
contains meets the threshold. Each template is compared with blocks at least twice its length, with 50% overlap, so
both one-line notices and full licences fit in a suitably sized block. Tokens are ordered by block frequency across
the corpus, and only each template's rarest tokens are indexed. A block is pruned if it has none of these (prefix
filter), too few tokens overall (length filter) or too few after the shared token (positional filter). The remaining
candidates are verified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shufflescope.llm import arrays
from shufflescope.llm.chunks import map_text_chunks
from shufflescope.llm.license_templates import PHRASES, TEMPLATES, Template
from shufflescope.llm.tables import select_document_texts
from shufflescope.llm.words import ALPHANUMERIC_LOWER, split_words
from shufflescope.operators.batches import Columns

# Limits the size of the broadcast index and of the token counts collected to the driver.
MAX_TEMPLATE_WORDS = 1_000_000
BLOCK_WORDS = tuple(128 << exponent for exponent in range(15))

_FINDINGS_SCHEMA = """
    doc_id BIGINT,
    n_words BIGINT,
    phrases ARRAY<STRUCT<word: BIGINT, label: STRING>>,
    matches ARRAY<STRUCT<block_start: BIGINT, template: INT, label: STRING, containment: DOUBLE, closest: BOOLEAN>>
"""
_MATCH_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("block_start", "i8"),
        ("template", "i8"),
        ("containment", "f8"),
        ("family_best", "f8"),
    ]
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_words: int | Sequence[int] = BLOCK_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_words, phrases, matches)`` for each document, in two scans and without shuffling text.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Word positions are
    zero-based. Each template uses the smallest size in ``block_words`` that is at least twice its length.

    - ``phrases``: ``(word, label)`` for the start position of every phrase occurrence, in order.
    - ``matches``: ``(block_start, template, label, containment, closest)`` for every block-template pair that meets
      the threshold, in order. ``closest`` is false if another template in the same family has higher containment
      in that block; ties are all marked closest.

    Null and empty texts have no words and no findings. Long texts are not truncated. Duplicate rows each produce an
    output row. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_document_texts(docs)
    broadcast = docs.sparkSession.sparkContext.broadcast
    catalogue = _TemplateCatalogue(templates, threshold, block_words)
    counts = (
        map_text_chunks(
            texts.select("text"),
            partial(_count_tokens, broadcast(catalogue)),
            "token INT, blocks BIGINT",
        )
        .groupBy("token")
        .agg(F.sum("blocks").alias("blocks"))
        .toArrow()
    )
    frequencies = np.zeros(len(catalogue.vocabulary), np.int64)
    frequencies[counts["token"].to_numpy()] = counts["blocks"].to_numpy()
    index = broadcast(_PrefixIndex(catalogue, frequencies))
    return map_text_chunks(
        texts, partial(_find_licenses, index, dict(phrases)), _FINDINGS_SCHEMA
    )


class _TokenizedTexts:
    """Word and bigram hashes for a batch of texts. A valid bigram starts at every word except a text's last."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, ALPHANUMERIC_LOWER)
        self.bounds = words.bounds
        self.counts = words.counts
        self.words = words.hashes()
        self.tokens = self.words[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[1:]

    def locate(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(start, text index, position in text)`` for the ``width``-word spans that lie within one text."""
        text_ids = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_ids + 1]
        return (
            starts[in_bounds],
            text_ids[in_bounds],
            (starts - self.bounds[text_ids])[in_bounds],
        )


class _TemplateCatalogue:
    """The templates as token sets. Throughout this module, set members are packed as ``set_id << 32 | token_id``."""

    def __init__(
        self,
        templates: Sequence[Template],
        threshold: float,
        block_words: int | Sequence[int],
    ) -> None:
        texts = _TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        strides = np.unique(block_words) // 2
        if not 0 < threshold <= 1 or texts.bounds[-1] > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The threshold lies above 0 and up to 1, for up to {MAX_TEMPLATE_WORDS} template words."
            )
        if strides[0] < 2 or not all(
            2 <= count <= strides[-1] for count in texts.counts
        ):
            raise ValueError(
                "A template has at least two words, and at most half as many as the largest block."
            )
        self.least_stride = strides[0]
        self.strides = strides[np.searchsorted(strides, texts.counts)]
        starts, template_ids, _ = texts.locate(np.arange(len(texts.tokens)), 2)
        self.vocabulary, token_ids = np.unique(
            texts.tokens[starts], return_inverse=True
        )
        self.members = arrays.sorted_distinct(template_ids << 32 | token_ids)
        self.sizes = np.bincount(self.members >> 32, minlength=len(templates))
        numerator, denominator = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self.needed = np.maximum(-(-self.sizes * numerator // denominator), 1)
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.families = np.unique(
            [template.family for template in templates], return_inverse=True
        )[1]

    def block_members(
        self, texts: _TokenizedTexts, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed template tokens in each block of ``2 * stride`` words, and each text's block bounds."""
        block_bounds = arrays.sizes_to_bounds(
            np.maximum(-(-texts.counts // stride) - 1, 1)
        )
        token_ids = (
            pc.index_in(pa.array(texts.tokens), pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        starts, text_ids, positions = texts.locate(np.flatnonzero(token_ids >= 0), 2)
        first_block = np.maximum((positions + 1) // stride - 1, 0)
        last_block = np.minimum(
            positions // stride, np.diff(block_bounds)[text_ids] - 1
        )
        members = [
            block_bounds[text_ids] + block << 32 | token_ids[starts]
            for block in (first_block, last_block)
        ]
        return arrays.sorted_distinct(np.concatenate(members)), block_bounds


class _PrefixIndex:
    """An inverted index of the templates' prefix tokens, with tokens ranked by ascending frequency."""

    def __init__(self, catalogue: _TemplateCatalogue, frequencies: np.ndarray) -> None:
        self.catalogue = catalogue
        self.ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self.members = self._ranked(catalogue.members)
        templates = self.members >> 32
        in_prefix = _count_remaining_tokens(templates) >= catalogue.needed[templates]
        postings = np.sort((self.members << 32 | templates)[in_prefix])
        self.posted_tokens = postings >> 32
        self.posted_templates = postings & 0xFFFFFFFF

    def join(
        self, block_members: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(block, template, containment)`` for all matches against templates with the given stride."""
        ranked = self._ranked(block_members)
        blocks, tokens = ranked >> 32, ranked & 0xFFFFFFFF
        candidates = self._candidates(blocks, tokens, self.catalogue.strides == stride)
        candidate_blocks = candidates >> 32
        templates = candidates & 0xFFFFFFFF
        overlaps = np.zeros(len(candidates), np.int64)
        for pairs, positions in arrays.expand_ranges_batched(
            *_find_equal_ranges(blocks, candidate_blocks)
        ):
            np.add.at(
                overlaps,
                pairs,
                _find_equal_ranges(
                    self.members, templates[pairs] << 32 | tokens[positions]
                )[1],
            )
        is_match = overlaps >= self.catalogue.needed[templates]
        return (
            candidate_blocks[is_match],
            templates[is_match],
            (overlaps / self.catalogue.sizes[templates])[is_match],
        )

    def _candidates(
        self, blocks: np.ndarray, tokens: np.ndarray, template_mask: np.ndarray
    ) -> np.ndarray:
        """Return ``block << 32 | template`` for the pairs that pass the length, prefix and positional filters."""
        min_overlap = self.catalogue.needed
        remaining = _count_remaining_tokens(blocks)
        probes = np.flatnonzero(
            _find_equal_ranges(blocks, blocks)[1] >= min_overlap[template_mask].min()
        )
        candidates = [np.empty(0, np.int64)]
        for hits, postings in arrays.expand_ranges_batched(
            *_find_equal_ranges(self.posted_tokens, tokens[probes])
        ):
            positions = probes[hits]
            templates = self.posted_templates[postings]
            passes_filters = template_mask[templates] & (
                remaining[positions] >= min_overlap[templates]
            )
            candidates.append((blocks[positions] << 32 | templates)[passes_filters])
        return arrays.sorted_distinct(np.concatenate(candidates))

    def _ranked(self, members: np.ndarray) -> np.ndarray:
        return np.sort(members >> 32 << 32 | self.ranks[members & 0xFFFFFFFF])


def _find_equal_ranges(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each key in a sorted array."""
    starts = np.searchsorted(sorted_values, keys)
    return starts, np.searchsorted(sorted_values, keys, "right") - starts


def _count_remaining_tokens(set_ids: np.ndarray) -> np.ndarray:
    return np.searchsorted(set_ids, set_ids, "right") - np.arange(len(set_ids))


def _count_tokens(
    catalogue: Broadcast[_TemplateCatalogue], chunk: pa.RecordBatch
) -> Columns:
    members, _ = catalogue.value.block_members(
        _TokenizedTexts(chunk["text"]), catalogue.value.least_stride
    )
    tokens, block_counts = np.unique(members & 0xFFFFFFFF, return_counts=True)
    return {"token": tokens, "blocks": block_counts}


def _find_licenses(
    index: Broadcast[_PrefixIndex], phrases: dict[str, str], chunk: pa.RecordBatch
) -> Columns:
    texts = _TokenizedTexts(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "n_words": texts.counts,
        "phrases": _find_phrases(texts, phrases),
        "matches": _build_match_lists(texts, index.value),
    }


def _find_phrases(texts: _TokenizedTexts, phrases: dict[str, str]) -> pa.ListArray:
    patterns = _TokenizedTexts(pa.array(list(phrases), pa.string()))
    hits_by_phrase = [np.empty((3, 0), np.int64)]
    for phrase_id in np.flatnonzero(patterns.counts):
        words = patterns.words[
            patterns.bounds[phrase_id] : patterns.bounds[phrase_id + 1]
        ]
        starts, text_ids, positions = texts.locate(
            np.flatnonzero(texts.words == words[0]), len(words)
        )
        is_match = (texts.words[starts[:, None] + np.arange(len(words))] == words).all(
            axis=1
        )
        hits_by_phrase.append(
            np.stack([np.full(len(starts), phrase_id), positions, text_ids])[
                :, is_match
            ]
        )
    hits = np.hstack(hits_by_phrase)
    phrase_ids, positions, text_ids = hits[:, np.lexsort(hits)].copy()
    labels = pa.array(list(phrases.values()), pa.string()).take(phrase_ids)
    return arrays.build_struct_lists(
        text_ids, len(texts.counts), word=positions, label=labels
    )


def _build_match_lists(texts: _TokenizedTexts, index: _PrefixIndex) -> pa.ListArray:
    matches_by_stride = [
        _match_templates(texts, index, stride)
        for stride in np.unique(index.catalogue.strides)
    ]
    matches = np.sort(np.concatenate([np.empty(0, _MATCH_DTYPE), *matches_by_stride]))
    return arrays.build_struct_lists(
        matches["text"],
        len(texts.counts),
        block_start=matches["block_start"],
        template=matches["template"],
        label=index.catalogue.labels.take(matches["template"]),
        containment=matches["containment"],
        closest=matches["containment"] == matches["family_best"],
    )


def _match_templates(
    texts: _TokenizedTexts, index: _PrefixIndex, stride: int
) -> np.ndarray:
    members, block_bounds = index.catalogue.block_members(texts, stride)
    blocks, templates, containments = index.join(members, stride)
    text_ids = np.searchsorted(block_bounds, blocks, "right") - 1
    group_ids = np.unique(
        blocks << 32 | index.catalogue.families[templates], return_inverse=True
    )[1]
    max_containment = np.zeros(len(blocks))
    np.maximum.at(max_containment, group_ids, containments)
    starts = (blocks - block_bounds[text_ids]) * stride
    return np.rec.fromarrays(
        [text_ids, starts, templates, containments, max_containment[group_ids]],
        _MATCH_DTYPE,
    )
