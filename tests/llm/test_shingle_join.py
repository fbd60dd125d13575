import random
import re
from collections import Counter, defaultdict

from tidemark.llm import shingle_join as J


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    parent, index = list(range(len(rows))), defaultdict(list)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in enumerate(sets):
        for j, n in Counter(j for s in own for j in index[s]).items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parent[find(i)] = find(j)
        for s in own:
            index[s].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {doc_id: (len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def families(rng, words, sizes, edits, members):
    rows = []
    for size in sizes:
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(members):
            text = list(base)
            for _ in range(rng.choice(edits)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text[:int(len(text) * rng.choice([1, 1, 0.97, 0.9]))])))
    return rows


def test_components_match_brute_force(docs):
    rng = random.Random(4)
    rows = families(rng, [f"w{i}" for i in range(900)], [3, 5, 20, 60, 150, 300, 1_100, 2_100], [0, 1, 2, 3, 20], 9)
    rows += [(500, None), (501, ""), (502, " \n"), (503, "a"), (504, "A "), (505, "a b"), (506, "a b c d")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(docs(rows), 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)


def test_one_of_each_component_stays(docs):
    text = " ".join(f"w{i}" for i in range(100))
    kept = J.keep_one_each(docs([(3, text), (3, text), (2, text + " end"), (5, "other words stand in this one"), (6, None), (7, "")])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(2, text + " end"), (5, "other words stand in this one"), (6, None), (7, "")]
    assert J.near_duplicates(docs([])).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_stay(docs):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (4, text + " end"), (None, "a lone text of some words"), (8, "one text of this id is here"), (8, "and this is quite another one")]
    assert sorted(r.text for r in J.keep_one_each(docs(rows)).collect()) == sorted(t for _, t in rows[1:])
