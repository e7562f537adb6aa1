import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from lodestar.plans import role_text
from lodestar.sources.tables import SCHEMAS, read_table


def _tables(spark, base):
    lines = {r["line_id"]: r for r in read_table(spark, base, "novel_lines").collect()}
    owners = defaultdict(set)
    for r in read_table(spark, base, "role_names").collect():
        for form in [r["name"], *(r["aliases"] or [])]:
            if form and form.strip():
                owners[r["book_id"], form.strip()].add(r["role_id"])
    return lines, owners


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typical_words_equal_direct_counts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines, owners = _tables(spark, base)
    stops = {r["word"].strip() for r in read_table(spark, base, "lexicon").collect() if r["is_stop"] and r["word"]}
    in_book, role_lines, together, size = Counter(), Counter(), Counter(), Counter()
    for r in lines.values():
        book, tokens = r["book_id"], set((r["text"] or "").split())
        size[book] += 1
        roles = {next(iter(owners[book, t])) for t in tokens if len(owners.get((book, t), ())) == 1}
        kept = {t for t in tokens if t not in stops and (book, t) not in owners and any(unicodedata.category(c)[0] in "LN" for c in t)}
        in_book.update((book, t) for t in kept)
        role_lines.update(roles)
        together.update((role, book, t) for role in roles for t in kept)
    scores = defaultdict(list)
    for (role, book, word), k in together.items():
        if k >= 2:
            score = k * math.log(k * size[book] / (role_lines[role] * in_book[book, word]))
            scores[role].append((-round(score, 9), word, k))
    want = {(role, i + 1): (word, k, -score) for role, found in scores.items() for i, (score, word, k) in enumerate(sorted(found)[:10])}
    got = {(r["role_id"], r["rank"]): (r["word"], r["lines"], round(r["score"], 9)) for r in role_text.role_typical_words(spark, base).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[key][:2] == want[key][:2] and abs(got[key][2] - want[key][2]) < 1e-8 for key in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_titles_equal_a_reading_in_order(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines, owners = _tables(spark, base)
    last, want, step = {}, {}, 0
    for r in sorted(lines.values(), key=lambda r: (r["line_no"] is not None, r["line_no"] or 0, r["line_id"])):
        for position, token in enumerate((r["text"] or "").split(), 1):
            step += 1
            found = sorted(owners.get((r["book_id"], token), ()))
            if len(found) == 1:
                last[r["file_name"], found[0]] = step
            elif found:
                seen = [(last[r["file_name"], c], c) for c in found if (r["file_name"], c) in last]
                want[r["line_id"], position] = (r["book_id"], token, found, max(seen)[1] if seen else None)
    got = role_text.role_title_resolution(spark, base).collect()
    assert want and len(got) == len(want)
    assert {(r["line_id"], r["position"]): (r["book_id"], r["form"], r["candidates"], r["role_id"]) for r in got} == want


def test_title_means_the_role_named_last(spark):
    # Made-up lines: roles 1 and 2 share the title "掌门".
    roles = spark.createDataFrame([(1, 1, "张三", ["掌门"], None, "M"), (2, 1, "李四", ["掌门"], None, "F")], SCHEMAS["role_names"])
    lines = spark.createDataFrame([(1, 1, "f", 1, 1, "掌门 张三 李四 掌门", None), (2, 1, "f", 1, 2, "张三　掌门", None),
                                   (3, 1, "g", 1, 3, "掌门", None), (4, 1, "g", 1, 4, None, None)], SCHEMAS["novel_lines"])
    got = {(r["line_id"], r["position"]): r["role_id"] for r in role_text.resolve_titles(lines, roles).collect()}
    assert got == {(1, 1): None, (1, 4): 2, (2, 2): 1, (3, 1): None}
