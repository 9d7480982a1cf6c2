"""Secrets in texts: long tokens and assigned values that a forest, trained on labelled findings, tells from harmless ones."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.boosted_trees import Forest
from airlake.llm.common import hashed_sample, table
from airlake.llm.random_forest import fit_random_forest

#: A token that could be a secret wherever it stands.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: An assignment, what stands before it if the value could be a secret of any length, and that value.
ASSIGNMENT = re.compile(r"[:=][=>]?[ \t]{0,8}(?=[^\s:=])")
NAMED = re.compile(r"(?:passw|passphrase|pwd|secret|token|key)[\w-]{0,30}[\"'\]]{0,2}[ \t]{0,8}$", re.IGNORECASE)
VALUE = re.compile(r"""(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)+)(?P=quote)|["'`]?(?P<bare>[^\s"'`]\S*)""")
#: Characters that end a sentence or a list entry after a value without quotes; brackets only if the value doesn't open them.
CLOSING = dict.fromkeys(",;.\"'`", "") | {")": "(", "]": "[", "}": "{"}
#: Characters before and after a token that its neighbours are taken from.
AROUND = 80
#: Labelled findings that the forest is fitted on at most, and neighbouring words it knows.
TRAINING_ROWS = 20_000
KNOWN_WORDS = 40
#: The share of trees from which a token counts as a secret.
THRESHOLD = 0.5

CLASSES = "aA9/"
SIZES = ["length", "distinct", "words", "slashes", "extension", "dashes", "assigned", "quoted", "named"]


def kinds(token: str) -> str:
    """The token with a letter for each kind of character: lower case, upper case, digit, other."""
    return "".join("a" if c.islower() else "A" if c.isupper() else "9" if c.isdigit() else "/" for c in token)


def neighbours(before: str, after: str) -> list[str]:
    """The two words before a token, and the one after it, in lower case."""
    words = re.findall(r"\w+", before.lower())[-2:]
    return words + [f">{x}" for x in re.findall(r"\w+", after.lower())[:1]]


def candidates(text: str) -> list[tuple[int, int]]:
    """Where texts could have a secret: long tokens, and whole values assigned to a password, secret, token or key.

    A value may hold long tokens, which are candidates of their own.
    """
    found = {m.span() for m in LONG.finditer(text)}
    for m in ASSIGNMENT.finditer(text):
        if NAMED.search(text[max(0, m.start() - 60) : m.start()]) and (value := VALUE.match(text, m.end())):
            start, end = value.span("quoted" if value["quoted"] else "bare")
            if not value["quoted"]:
                used = set(text[start:end])
                while end > start and CLOSING.get(text[end - 1], text[end - 1]) not in used:
                    end -= 1
            if end > start:
                found.add((start, end))
    return sorted(found, key=lambda x: (x[0], -x[1]))


def token_features(token: str, before: str, after: str, words: list[str], dictionary: frozenset[str]) -> list[float]:
    """Numbers about a token and its neighbours.

    They are its length, how often each kind of character follows each, the share of it that words of
    the dictionary cover, its looks as a path, and which of the known ``words`` stand beside it.
    """
    shape = kinds(token)
    steps = Counter(zip(shape, shape[1:], strict=False))
    covered = sum(len(x) for x in re.findall(r"[a-z]+|[A-Z][a-z]+", token) if len(x) > 2 and x.lower() in dictionary)
    sizes = [len(token), len(set(token)) / len(token), covered / len(token), token.count("/"), bool(re.match(r"\.\w", after)), token.count("-"), before.rstrip(" \"'")[-1:] in ("=", ":"), before[-1:] in ("\"", "'"), bool(NAMED.search(before.rstrip(" \t\"'`").rstrip(":=>")[-60:]))]
    beside = set(neighbours(before, after))
    return [*map(float, sizes), *(steps[a, b] / len(token) for a in CLASSES for b in CLASSES), *(float(x in beside) for x in words)]


class SecretModel:
    """A forest with the neighbouring words and the dictionary that its features need."""

    def __init__(self, findings: list[tuple[str, str, str, int]]):
        beside: Counter[str] = Counter()
        free: Counter[str] = Counter()
        for _, before, after, _ in findings:
            beside.update(set(neighbours(before, after)))
            free.update(set(re.findall(r"[a-z]{3,}", (before + after).lower())))
        self.words = [x for x, _ in sorted(beside.items(), key=lambda x: (-x[1], x[0]))[:KNOWN_WORDS]]
        self.dictionary = frozenset(x for x, n in free.items() if n > 1)
        rows = [token_features(*x[:3], self.words, self.dictionary) for x in findings]
        width = len(SIZES) + len(CLASSES) ** 2 + len(self.words)
        self.forest: Forest = fit_random_forest(np.array(rows, float).reshape(len(findings), width), np.array([x[3] for x in findings], float))

    def scores(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """The share of trees that take each token, given with its neighbours, for a secret."""
        if not found:
            return np.zeros(0)
        return self.forest.mean(np.array([token_features(*x, self.words, self.dictionary) for x in found], float))


def fit_secret_model(findings: DataFrame, most: int = TRAINING_ROWS) -> SecretModel:
    """A model fitted on labelled findings: ``token``, ``before``, ``after`` and ``is_secret``.

    Rows with a null token or label are left out. At most ``most`` rows reach the driver, chosen
    by a hash.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after")]
    usable = findings.where("length(token) > 0 and is_secret is not null").select("token", *text, F.col("is_secret").cast("int"))
    return SecretModel([tuple(r) for r in hashed_sample(usable, most, "token", "before", "after").collect()])


def secrets_in(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The secrets in whole texts: ``doc_id``, ``start`` and ``end`` in code points, and ``score``.

    A secret within another one has no row of its own, nor has a document without secrets or with a null text.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)):
                text = text.as_py() or ""
                for start, end in candidates(text):
                    places.append((row, doc_id, start, end))
                    found.append((text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]))
            kept, last = [], (-1, 0)
            for (row, *place), score in zip(places, model.scores(found).tolist(), strict=True):
                if score >= THRESHOLD and (row, place[2]) > last:
                    kept.append((*place, score))
                    last = row, place[2]
            columns = zip(*kept, strict=True) if kept else [[]] * 4
            types = pa.int64(), pa.int32(), pa.int32(), pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["doc_id", "start", "end", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, start int, end int, score double")


def document_secrets(spark: SparkSession, data_dir: str, findings: DataFrame) -> DataFrame:
    """The secrets in all documents of a data folder, told by a model of these labelled findings."""
    return secrets_in(table(spark, data_dir, "documents"), fit_secret_model(findings))
