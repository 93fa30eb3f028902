"""N-best segmentation of texts into the pieces of a SentencePiece model, and back.

The pieces that fit a text form a lattice. A forward Viterbi pass finds the best
score up to each position. A search from the end back to the start then uses
these scores as its estimate of what is left. They are exact, so complete
segmentations leave the queue in order of their scores.

No piece mixes letters with other characters, but for spaces in front, so a
text's lattice falls apart into that of its words and the signs between them.
The different words of many texts are searched side by side, and remembered for
the texts that follow.

The scores are logarithms of chances. A byte-pair model has none, only the order
in which its pieces were merged. By Zipf's law their chances fall with that rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from math import log
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import code_points, release_memory, run_starts, slices

SPACE = "▁"
#: Letters, other signs and line breaks, the first two with the spaces before them. The raised two counts as a sign, as it has a piece with a full stop.
WORDS = re.compile(r" *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+| +|\n")
#: The chance of a merged piece is taken as 1 / (its rank + this).
RANK_OFFSET = 200
#: A worker forgets its words when it knows more than this.
CACHED_WORDS = 300_000
#: Words are searched side by side while their lattices have no more positions than this.
POSITIONS = 100_000

#: Of a word, best first: the ids of its best segmentations as the bytes of 32-bit numbers, and their scores.
Found = tuple[tuple[bytes, ...], tuple[float, ...]]


def chances(scores: dict[str, float]) -> dict[str, float]:
    """Logarithms of the pieces' chances, from a model's scores.

    Scores that are whole numbers are merge ranks. Single characters come after all merges, so they are ranked
    among themselves.
    """
    if any(x % 1 for x in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    kinds = [x for x in ranked if len(x) == 1], [x for x in ranked if len(x) > 1]
    return {x: -log(i + RANK_OFFSET) for kind in kinds for i, x in enumerate(kind)}


class Pieces:
    """The vocabulary of a model: ids and scores by text, with plain spaces, and one id for each byte."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text: dict[int, bytes] = {}
        ids: dict[str, int] = {}
        self.byte = [0] * 256
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                ids[piece] = i
                self.text[i] = piece.encode()
        scores = chances({x: own.get_score(i) for x, i in ids.items()})
        self.known = {x: (i, scores[x]) for x, i in ids.items()}
        if not all(map(WORDS.fullmatch, self.known)):
            raise ValueError("the model has pieces that reach over the end of a word")
        # The pieces as a tree: a node for all that some piece starts with, found by its parent's number and its last character.
        nodes = {x: i for i, x in enumerate(dict.fromkeys(x[:i] for x in self.known for i in range(len(x) + 1)))}
        steps = sorted((nodes[x[:-1]] << 21 | ord(x[-1]), i) for x, i in nodes.items() if x)
        self.steps, self.to = np.array(steps, dtype=np.int64).reshape(-1, 2).T.copy()
        ends = [self.known.get(x, (-1, float("-inf"))) for x in nodes]
        self.node_id = np.array([i for i, _ in ends], dtype=np.int32)
        self.node_score = np.array([score for _, score in ends])
        self.longest = max(map(len, self.known))
        #: Bytes serve only for characters without a piece, and cost more than any character that has one.
        self.byte_score = min((s for x, (_, s) in self.known.items() if len(x) == 1), default=0.0) - 1

    def n_best(self, words: list[str], n: int) -> dict[str, Found]:
        """The ``n`` best segmentations of every word and their scores."""
        found: dict[str, Found] = {}
        words = sorted(words, key=len)
        while words:
            # Words of like length share a table as wide as the longest of them.
            fit = 1
            while fit < len(words) and (fit + 1) * len(words[fit]) <= POSITIONS:
                fit += 1
            found.update(zip(words[:fit], self._search(words[:fit], n)))
            words = words[fit:]
        return found

    def _lattice(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece by start, length less one and word. A character's bytes have the id -1 - character."""
        chars = code_points(words).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(chars)) - run_starts(sizes)[word]
        at, node, fits = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), []
        for length in range(self.longest):
            inside = start[at] + length < sizes[word[at]]
            at, node = at[inside], node[inside]
            step = node << 21 | chars[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, node = at[known], self.to[place[known]]
            if not len(at):
                break
            fits.append((at, node))
        # No wider than the longest piece that fits.
        own = np.full((sizes.max(), max(len(fits), 1), len(words)), -np.inf)
        ids = np.zeros(own.shape, dtype=np.int32)
        for length, (at, node) in enumerate(fits):
            own[start[at], length, word[at]] = self.node_score[node]
            ids[start[at], length, word[at]] = self.node_id[node]
        lone = np.flatnonzero(own[start, 0, word] == -np.inf)
        n_bytes = 1 + sum((chars[lone] >= least).astype(int) for least in (0x80, 0x800, 0x10000))
        own[start[lone], 0, word[lone]] = self.byte_score * n_bytes
        ids[start[lone], 0, word[lone]] = -1 - chars[lone]
        return own, ids

    def _search(self, words: list[str], n: int) -> Iterator[Found]:
        sizes = np.array([len(w) for w in words])
        own, ids = self._lattice(words, sizes)
        width, longest, many = own.shape
        # Forward: the best score up to each position.
        best = np.full((width + longest + 1, many), -np.inf)
        best[0] = 0
        for i in range(width):
            reached = best[i + 1 : i + 1 + longest]
            np.maximum(reached, best[i] + own[i], out=reached)
        # Backward: every word has a queue of its n best entries. An entry stands for the best segmentation with a certain end:
        # its score, where that end starts, the score of the end, its first piece, and the link to the pieces after that.
        score, place, done = np.full((n, many), -np.inf), np.zeros((n, many), dtype=np.int64), np.zeros((n, many))
        score[0], place[0] = best[sizes, np.arange(many)], sizes
        piece, link = np.zeros((n, many), dtype=np.int32), np.full((n, many), -1)
        lengths, linked, n_linked = np.arange(longest, 0, -1)[:, None], [], 0
        for k in range(n):
            live = np.flatnonzero(place[k])
            while len(live):
                # One way in keeps the entry's score; it is followed. The others are new entries, if they are among the best.
                start, after = place[k, live] - lengths, done[k, live]
                from_start = np.maximum(start, 0)
                ways = own[from_start, lengths - 1, live]
                total = best[from_start, live] + ways
                total[start < 0] = -np.inf
                first = total.argmax(axis=0), np.arange(len(live))
                linked.append((piece[k, live], link[k, live]))
                here = np.arange(n_linked, n_linked + len(live))
                n_linked += len(live)
                piece[k, live], link[k, live] = ids[start[first], longest - 1 - first[0], live], here
                place[k, live], done[k, live] = start[first], after + ways[first]
                if k + 1 < n:
                    pieces, links = ids[from_start, lengths - 1, live], np.tile(here, (longest, 1))
                total[first] = -np.inf
                for j in range(k + 1, n):
                    # The best of the new entries takes the place of a worse one, which then looks for its own place.
                    new = total.argmax(axis=0), first[1]
                    better = np.flatnonzero(total[new] + after > score[j, live])
                    if not len(better):
                        continue
                    new, to = (new[0][better], better), live[better]
                    old = score[j, to], place[j, to], done[j, to], piece[j, to], link[j, to]
                    score[j, to], place[j, to], done[j, to] = total[new] + after[better], start[new], ways[new] + after[better]
                    piece[j, to], link[j, to] = pieces[new], links[new]
                    total[new], start[new], ways[new] = old[0] - after[better], old[1], old[2] - after[better]
                    pieces[new], links[new] = old[3], old[4]
                live = live[place[k, live] > 0]
        # From the start along the links; the last one of each path is the end of the word, which is no piece.
        all_pieces, all_links = (np.concatenate(x) for x in zip(*linked))
        entry = np.flatnonzero(score.T.ravel() > -np.inf)
        own, after, path = piece.T.ravel()[entry], link.T.ravel()[entry], []
        while len(entry):
            path.append((entry, own))
            own, after = all_pieces[after], all_links[after]
            entry, own, after = (x[after >= 0] for x in (entry, own, after))
        entry, flat = (np.concatenate(x) for x in zip(*path))
        packed, ends = flat[np.argsort(entry, kind="stable")].tobytes(), (np.cumsum(np.bincount(entry, minlength=n * many)) * 4).tolist()
        with_bytes = np.bincount(entry, weights=flat < 0, minlength=n * many).tolist()
        begins = [0, *ends]
        for i, scores in enumerate(score.T.tolist()):
            scores = tuple([x for x in scores if x > float("-inf")])
            yield tuple([self._with_bytes(packed[begins[j]:ends[j]]) if with_bytes[j] else packed[begins[j]:ends[j]] for j in range(i * n, i * n + len(scores))]), scores

    def _with_bytes(self, ids: bytes) -> bytes:
        """``ids`` with the ids of its bytes for each character without a piece."""
        listed = np.frombuffer(ids, dtype=np.int32).tolist()
        return np.array([i for x in listed for i in ([x] if x >= 0 else self._bytes(-1 - x))], dtype=np.int32).tobytes()

    def _bytes(self, char: int) -> list[int]:
        return [self.byte[b] for b in chr(char).encode("utf-8", "surrogatepass")]


def _loss(scores: tuple[float, ...]) -> float:
    """What a word's second choice costs; a word without one can't take it."""
    return scores[0] - scores[1] if len(scores) > 1 else float("inf")


def _combined(scores: list[tuple[float, ...]], n: int, losses: list[float] | None = None) -> list[tuple[float, tuple[tuple[int, int], ...]]]:
    """The ``n`` best sums of one score per word, each with the words (by position) that don't take their first choice, and their choice.

    Only the words that lose least by their second choice matter. ``losses`` tells what each word loses, where that is known.
    """
    losses = losses or list(map(_loss, scores))
    best, sums = sum(map(itemgetter(0), scores)), [(0.0, ())]
    for i in nsmallest(n - 1, range(len(scores)), key=losses.__getitem__):
        own = scores[i]
        sums = nsmallest(n, [(a + own[0] - b, (*others, (i, j)) if j else others) for a, others in sums for j, b in enumerate(own)])
    return [(best - x, others) for x, others in sums]


def _joined(known: list[tuple], others: tuple[tuple[int, int], ...]) -> np.ndarray:
    """The ids of a text whose words take their first choice, but for ``others``."""
    parts = [x[0][0] for x in known]
    for i, j in others:
        parts[i] = known[i][0][j]
    return np.frombuffer(b"".join(parts), dtype=np.int32)


def encode(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text", n: int = 2) -> DataFrame:
    """``doc_id``, ``ids`` (the best segmentation), ``n_pieces``, ``other_ids`` (the next best ones) and ``scores`` (of all ``n``) for every row.

    ``model`` is the content of a SentencePiece model file. As such models ask, the text gets one space in
    front. A null or empty text has no ids and no scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model))

    def segment(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, remembered = shared.value, {}
        for part in slices(frames):
            texts = [WORDS.findall(" " + t) if t else [] for t in part["text"]]
            if len(remembered) > CACHED_WORDS:
                remembered = {}
            new = pieces.n_best(list(set().union(*texts).difference(remembered)), n)
            remembered |= {w: (*found, _loss(found[1])) for w, found in new.items()}
            ids, other_ids, scores = [], [], []
            for words in texts:
                known = [remembered[w] for w in words]
                best = _combined([x[1] for x in known], n, [x[2] for x in known]) if known else []
                ids.append(_joined(known, ()))
                other_ids.append([_joined(known, others) for _, others in best[1:]])
                scores.append([x for x, _ in best])
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "n_pieces": [len(x) for x in ids], "other_ids": other_ids, "scores": scores}, index=part.index)
        del remembered
        release_memory()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInPandas(segment, f"doc_id {kind}, ids array<int>, n_pieces long, other_ids array<array<int>>, scores array<double>")


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with the text of their ``ids`` as ``decoded``; no ids give an empty text.

    Spark looks the pieces up itself, so that no second Python worker stands beside the one that encodes. A piece can
    be a single byte of a character, so they are joined as hexadecimal digits.
    """
    text = Pieces(model).text
    known = F.split(F.lit(",".join(text.get(i, b"").hex() for i in range(max(text, default=0) + 1))), ",")
    joined = F.array_join(F.transform(F.col(ids), lambda i: F.get(known, i)), "")
    # The first character is the space that was put in front.
    return encoded.withColumn("decoded", F.coalesce(F.substr(F.unhex(joined).cast("string"), F.lit(2)), F.lit("")))
