"""Count tokens of documents and keep the counts right through edits.

A text is cut into leaves where the tokenizer always ends a pre-token: before
a space or line break that follows a visible ASCII character. A leaf's tokens
then don't depend on its neighbours. A binary tree holds the leaves' counts
and their sums, so an edit costs the leaves that it touches and one path up.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the byte-pair vocabularies split a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
_CUT = re.compile(r"[!-~](?=[ \n])")
TREE = "struct<starts:array<int>,sums:array<int>>"


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; every executor must be able to read it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoding(path: str, special: tuple[str, ...] = ()):
    """A tokenizer from a file of ranks; special tokens get the ids after the last rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                             special_tokens={name: len(ranks) + i for i, name in enumerate(special)})


class CountTree:
    """A text's leaves and their token counts; sums[1] is the whole text's count, leaf i is sums[leaves + i]."""

    def __init__(self, text: str, encoding, starts: list[int] | None = None, sums: list[int] | None = None):
        self.encoding, self.encoded = encoding, 0
        if starts is None:
            starts = [0]
            while cut := _CUT.search(text, starts[-1] + LEAF_CHARS):
                starts.append(cut.end())
        self.starts = starts
        self.leaves = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]
        self.home = list(range(len(starts)))  # where a leaf's text is, after edits that joined leaves
        self.sums = list(sums) if sums else [0] * len(starts) + [self._count(leaf) for leaf in self.leaves]
        if not sums:
            for i in range(len(starts) - 1, 0, -1):
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoding.encode_ordinary(text))

    def _put(self, leaf: int, text: str, count: int) -> None:
        self.leaves[leaf] = text
        node = leaf + len(self.starts)
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def total(self) -> int:
        return self.sums[1] if len(self.sums) > 1 else 0

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace a span of the original text; spans must come from the last to the first and not overlap."""
        first = self.home[bisect_right(self.starts, start) - 1]
        last = max(first, self.home[bisect_right(self.starts, max(start, end - 1)) - 1])
        joined = "".join(self.leaves[first:last + 1])
        at = start - self.starts[first]
        joined = joined[:at] + new + joined[at + end - start:]
        while first and joined[:1] not in (" ", "\n"):  # the border is safe no longer: take the neighbour in
            first = self.home[first - 1]
            joined = self.leaves[first] + joined
        while last + 1 < len(self.leaves) and not ("!" <= joined[-1:] <= "~"):
            last += 1
            joined += self.leaves[last]
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "", 0)
            self.home[leaf] = first
        for leaf in range(last + 1, len(self.leaves)):
            if self.leaves[leaf] or self.home[leaf] == leaf:
                break
            self.home[leaf] = first
        self._put(first, joined, self._count(joined))


def token_tree(text: str, vocabulary: str) -> Column:
    """A text column's count tree as starts and sums; null for a null text."""

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(vocabulary)
        trees = [None if text is None else CountTree(text, encoding) for text in (t.as_py() for t in texts)]
        return pa.array([t and {"starts": t.starts, "sums": t.sums} for t in trees],
                        pa.struct([("starts", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))]))

    return build(F.col(text))


def edited_count(text: str, tree: str, edits: str, vocabulary: str) -> Column:
    """Tokens of a text after edits, and the characters encoded anew for that.

    edits is an array of (start, end, new) over the text's code points; spans must not overlap.
    """

    @F.arrow_udf("struct<tokens:long,encoded:long>")
    def recount(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encoding, rows = load_encoding(vocabulary), []
        for i in range(len(texts)):
            known, spans = trees[i].as_py(), changes[i].as_py()
            if known is None or not spans:
                rows.append({"tokens": known["sums"][1] if known else 0, "encoded": 0})
                continue
            counted = CountTree(texts[i].as_py(), encoding, known["starts"], known["sums"])
            for span in sorted(spans, key=lambda s: -s["start"]):
                counted.replace(span["start"], span["end"], span["new"])
            rows.append({"tokens": counted.total(), "encoded": counted.encoded})
        return pa.array(rows, pa.struct([("tokens", pa.int64()), ("encoded", pa.int64())]))

    return recount(F.col(text), F.col(tree), F.col(edits))


def counts_after_masking(spark, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses are masked.

    Returns doc_id, n_tokens, n_edits, n_tokens_masked and n_chars_encoded, the
    characters that had to be encoded again. A null text has no tokens.
    """
    from tripsight.llm.secrets import SecretRule, rule_spans

    address = SecretRule("mail", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    spans = F.when(F.contains("text", F.lit("@")), rule_spans(F.col("text"), address, 0))
    edits = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("[mail]").alias("new")))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", edits.alias("edits"))
    counted = docs.withColumn("tree", token_tree("text", vocabulary_path()))
    counted = counted.withColumn("masked", edited_count("text", "tree", "edits", vocabulary_path()))
    tokens = F.coalesce(F.try_element_at("tree.sums", F.lit(2)), F.lit(0)).cast("long")
    return counted.select("doc_id", tokens.alias("n_tokens"), F.coalesce(F.size("edits"), F.lit(0)).alias("n_edits"),
                          F.col("masked.tokens").alias("n_tokens_masked"), F.col("masked.encoded").alias("n_chars_encoded"))
