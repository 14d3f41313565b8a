"""A memory-mapped lexicon: a minimal acyclic automaton from words to token ids.

Words with the same endings share states, so a large vocabulary stays small. Every
transition knows how many words come before its own in sorted order; summed along a word's
path, that is the word's number, which leads to its token ids. All tables lie in one flat
file that the Python workers of a machine map into memory and share.
"""

from __future__ import annotations

import mmap
from array import array


def compile_lexicon(entries: dict[bytes, bytes], path: str) -> None:
    """Write the automaton for ``entries`` (word to packed token ids) to ``path``."""
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    sizes: list[int] = []

    def registered(node: list) -> int:
        """The number of an equal state, or of this one if it is new."""
        key = (node[0], *node[1])
        if key not in registry:
            registry[key] = len(states)
            states.append((node[0], node[1]))
            sizes.append(node[0] + sum(sizes[to] for _, to in node[1]))
        return registry[key]

    # The path of the last word is open: [is a word, finished transitions], joined by `labels`.
    open_nodes, labels, words = [[False, []]], b"", sorted(entries)
    for word in [*words, None]:
        common = 0
        while word is not None and common < min(len(word), len(labels)) and word[common] == labels[common]:
            common += 1
        while len(open_nodes) > common + 1:
            done = registered(open_nodes.pop())
            open_nodes[-1][1].append((labels[len(open_nodes) - 1], done))
        if word is not None:
            open_nodes += [[False, []] for _ in word[common:]]
            open_nodes[-1][0] = True
            labels = word
    root = registered(open_nodes[0])

    first, final, label, target, skipped = array("i"), bytearray(), bytearray(), array("i"), array("i")
    for is_word, moves in states:
        first.append(len(label))
        final.append(is_word)
        before = int(is_word)
        for byte, to in moves:
            label.append(byte)
            target.append(to)
            skipped.append(before)
            before += sizes[to]
    first.append(len(label))
    starts, ids = array("i", [0]), bytearray()
    for word in words:
        ids += entries[word]
        starts.append(len(ids))
    with open(path, "wb") as out:
        out.write(array("i", [root, len(states), len(label), len(words)]).tobytes())
        for table in (first, target, skipped, starts):
            out.write(table.tobytes())
        out.write(final + label + ids)


class Lexicon:
    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        self.root, n_states, n_moves, n_words = view[:16].cast("i")
        at = 16
        tables = []
        for n in (n_states + 1, n_moves, n_moves, n_words + 1):
            tables.append(view[at:at + 4 * n].cast("i"))
            at += 4 * n
        self.first, self.target, self.skipped, self.starts = tables
        self.final = view[at:at + n_states]
        self.labels = at + n_states
        self.ids = self.labels + n_moves

    def find(self, word: bytes) -> bytes | None:
        """The packed token ids of a word, or None if the lexicon lacks it."""
        state, number, labels, find = self.root, 0, self.labels, self.map.find
        for byte in word:
            move = find(byte.to_bytes(), labels + self.first[state], labels + self.first[state + 1]) - labels
            if move < 0:
                return None
            number += self.skipped[move]
            state = self.target[move]
        return self.map[self.ids + self.starts[number]:self.ids + self.starts[number + 1]] if self.final[state] else None
