"""Language identification with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of the four-byte pieces that are usual in it.
The filters lie side by side: one byte per slot holds a bit for each of eight
languages, so one lookup returns all languages that know a piece. A text's pieces
are counted per language, each count is corrected for the false hits its filter
gives, and the language that knows the largest share wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm import labelled

UNKNOWN = "und"
#: Slots are numbered with this many bits; each piece takes one slot per multiplier.
SLOT_BITS = 20
MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters count as spaces.
AS_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


class LanguageModel(NamedTuple):
    languages: list[str]
    planes: list[np.ndarray]  # for every eight languages, one byte per slot
    false_hits: np.ndarray


def _pieces(text: str) -> np.ndarray:
    """Every four-byte piece of a text, as numbers."""
    data = b" " + text.lower().encode().translate(AS_SPACE) + b"  "
    return np.ndarray((len(data) - 3,), "<u4", data, strides=(1,)).copy()


def _slots(pieces: np.ndarray) -> list[np.ndarray]:
    return [(pieces * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS]


def train(docs: DataFrame, lang_col: str = "lang", per_language: int = 500, usual: float = 0.02,
          id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language.

    A piece is usual in a language if it occurs in more than one of its sampled
    documents and in the share ``usual`` of them. Documents without a language,
    an id or a text teach nothing.
    """
    texts: dict[str, list[str]] = {}
    for text, lang in labelled.sample(docs, docs.select(id_col, lang_col), lang_col, per_language,
                                      id_col=id_col, text_col=text_col):
        texts.setdefault(lang, []).append(text)
    languages = sorted(texts)
    planes = [np.zeros(1 << SLOT_BITS, np.uint8) for _ in range(0, len(languages), 8)]
    for i, lang in enumerate(languages):
        found, in_docs = np.unique(np.concatenate([np.unique(_pieces(t)) for t in texts[lang]]), return_counts=True)
        least = min(2, len(texts[lang]))
        for slots in _slots(found[in_docs >= max(least, usual * len(texts[lang]))]):
            planes[i // 8][slots] |= np.uint8(1 << i % 8)
    full = np.concatenate([BITS[p].mean(axis=0) for p in planes])[:len(languages)] if planes else np.zeros(0)
    return LanguageModel(languages, planes, full ** len(MULTIPLIERS))


def known_shares(text: str, model: LanguageModel) -> np.ndarray:
    """For each language, the share of the text's pieces that it knows, without false hits."""
    pieces = _pieces(text)
    slots = _slots(pieces)
    hits = []
    for plane in model.planes:
        masks = plane[slots[0]]
        for s in slots[1:]:
            masks &= plane[s]
        hits.append(np.bincount(masks, minlength=256) @ BITS)
    share = np.concatenate(hits)[:len(model.languages)] / len(pieces)
    return np.clip((share - model.false_hits) / (1 - model.false_hits), 0, 1)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's part of all languages' shares.

    A null text, or one without any letter, is ``und`` with score 0, as is every
    text if the model knows no language. On a tie the first language by name
    wins. All rows and columns stay; columns of these two names are replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found = []
        for t in texts:
            text = t.as_py()
            if not text or not model.languages or not LETTER.search(text):
                found.append((UNKNOWN, 0.0))
                continue
            share = known_shares(text, model)
            best = int(share.argmax())
            found.append((model.languages[best], float(share[best] / (share.sum() or 1.0))))
        lang, score = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*rest, language.asNondeterministic()(F.col(text_col)).alias("_language"))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))
