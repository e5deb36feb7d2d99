import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_dedup
from tessera.operators.components import components
from tessera.llm.line_dedup import drop_boilerplate
from tessera.llm.near_dedup import drop_duplicates, duplicate_classes
from tessera.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()


@pytest.mark.parametrize("block", [1000, 3])
@pytest.mark.parametrize("n", [2, 5])
def test_classes_equal_all_pairs(docs, rows, scratch, monkeypatch, n, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    sets = {r[0]: shingle_set(r[1], n) for r in rows if r[0] is not None}
    expected = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads along links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    expected[j] = min(expected[j], expected[i])
    got = duplicate_classes(docs, scratch, n).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) and (r.doc_id is None or r.n_shingles == len(sets[r.doc_id])) for r in got)


@pytest.mark.parametrize("block", [1000, 1])
def test_unlike_texts_in_front_do_not_part_near_copies(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    words = [f"word{n}" for n in range(120)]
    members, of = near_dedup.shingles(pa.array(words), 1)
    registers = near_dedup.registers(members, of)
    # For each band a short text of those words that set the band's registers in the long one.
    texts = [" ".join({words[w] for w in registers[:, k:k + near_dedup.BAND].argmax(axis=0)}) for k in range(0, near_dedup.REGISTERS, near_dedup.BAND)]
    texts += [" ".join(words), " ".join(words[:110] + [f"new{n}" for n in range(10)])]
    got = {r.doc_id: r.component_id for r in duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scratch, 1).collect()}
    assert got[len(texts) - 1] == got[len(texts) - 2] == len(texts) - 2


def test_one_of_each_group_stays(docs, none, scratch):
    kept = drop_duplicates(docs, scratch)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id in (3, 35, 36, 37, 38)").select("doc_id").collect() == [(3,)]
    assert drop_duplicates(none, f"{scratch}/none").count() == 0


def test_components_of_a_long_chain(spark, scratch):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert components(links, scratch).filter("component = 0").count() == 199


def test_repeats_equal_brute_force(docs, rows, none):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows if r[0] is not None}
    first = {}
    for i, words in sorted(texts.items()):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for r in remove_repeats(docs).filter("doc_id is not null").collect():
        words = texts[r.doc_id]
        cut = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed) == (len(words), len(cut))
        assert r.kept == " ".join(w for k, w in enumerate(words) if k not in cut)
    assert remove_repeats(none).count() == 0


def test_boilerplate_lines_go_but_copies_stay(spark, none):
    pages = [(n, f"own {n}\nmenu home\nend {n}", "a") for n in range(20)] + [(100 + n, "a copied page\nwith two lines", "a") for n in range(20)]
    pages += [(200, "menu home", "b"), (201, None, "a"), (202, "menu home\nx", None)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got[3] == "own 3\nend 3"
    assert got[105] == "a copied page\nwith two lines"
    assert got[200] == "menu home" and got[201] is None and got[202] == "menu home\nx"
    assert drop_boilerplate(none).columns == none.columns
    clashing = spark.createDataFrame([(*p, "x", "y") for p in pages], "doc_id long, text string, source string, __dropped string, __site string")
    assert {r.doc_id: r.text for r in drop_boilerplate(clashing).filter("__dropped = 'x'").collect()} == got
