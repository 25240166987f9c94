"""The corpus jobs against brute-force versions, library results and held-out labels."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from plantflow import session
from plantflow.llm import bpe, decontamination, jaccard_join, language, quality, repeated_passages
from plantflow.llm import repeated_strings, sharding, token_counts, toxicity

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_jaccard_groups(docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(jaccard_join.jaccard_groups(docs, size, str(percent / 100)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_unlike_versions_of_a_text_are_compared_once(spark, monkeypatch):
    """Made-up versions of one text that agree on many parts but mostly stay below the threshold."""
    draw, rows = random.Random(3), []
    for i in range(200):
        words = [f"w{k}" for k in range(300)]
        for slot in draw.sample(range(60), 4):
            words[5 * slot] = f"x{i}"
        rows.append((i, " ".join(words)))
    made, linked = [], jaccard_join._linked

    def counted(pairs, *args):
        made.append((pairs.count(), pairs.distinct().count()))
        return linked(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert made[-1][1] > 1000 and made[-1][0] < 5 * made[-1][1]


def test_near_copies_leave_no_working_tables(spark, docs):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {*folder.rglob("shingle*")}
    assert jaccard_join.drop_near_copies(docs).count() < docs.count()
    assert {*folder.rglob("shingle*")} == before


def test_working_tables_leave_no_shuffle_files(spark):
    """A query's shuffle files go when it ends, not when the driver happens to collect garbage."""
    folders = [Path(str(f)) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled() -> set[Path]:
        return {f for folder in folders for f in folder.rglob("shuffle_*.data")}

    before, setting = shuffled(), spark.conf.get(session.SHUFFLE_CLEANUP, None)
    with session.passing_tables(spark, "test") as keep:
        assert keep(spark.range(10000).groupBy("id").count(), "counts").count() == 10000
        end = time.monotonic() + 20
        while shuffled() - before and time.monotonic() < end:  # files are deleted in the background
            time.sleep(0.1)
        assert not shuffled() - before
    assert spark.conf.get(session.SHUFFLE_CLEANUP, None) == setting


def test_descriptions_are_shuffled_once(spark, docs, monkeypatch):
    """Later steps read bitmaps and parts from a table of their own, which holds one document of each class."""
    made, materialize = {}, session.materialize

    def counted(df, label, path=None):
        made[label] = materialize(df, label, path)
        if label == "shingle-bands":
            assert made[label].select("id").distinct().count() == made["shingle-classes"].count()
        return made[label]

    monkeypatch.setattr(session, "materialize", counted)
    jaccard_join.jaccard_groups(docs)
    assert "bands" not in made["shingle-sets"].columns and {"bits", "parts"} < {*made["shingle-bands"].columns}


def test_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    found = by_id(repeated_passages.remove_repeated_passages(docs.selectExpr("*", "1 as known")))
    for i, text in sorted(texts.items()):
        w = SPACED.findall(text or "")
        gone = {k + j for k in range(len(w) - 12) if first.setdefault(tuple(w[k : k + 13]), i) < i for j in range(13)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert SPACED.findall(found[i]["text"]) == [x for k, x in enumerate(w) if k not in gone]


def check_repeated_strings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    places = Counter(t[a : a + 200] for t in data.values() for a in range(len(t) - 199))
    found = by_id(repeated_strings.remove_repeated_strings(docs))
    for i, t in data.items():
        gone = bytearray(len(t))
        for a in range(len(t) - 199):
            if places[t[a : a + 200]] > 1:
                gone[a : a + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(t), sum(gone), spans)
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(t, gone) if not g)


def test_repeated_strings(docs, texts):
    check_repeated_strings(docs, texts)


def test_texts_are_compressed_before_they_meet_repeated_strings(texts):
    given = pa.RecordBatch.from_pydict({"doc_id": [*texts], "text": [*texts.values()]})
    (packed,) = repeated_strings._pack(iter([given]))
    assert packed.column("packed").nbytes < given.column("text").nbytes / 2
    assert repeated_strings._texts(packed).to_pylist() == [*texts.values()]


def test_strings_repeated_at_any_distance_in_one_text(spark):
    # Made-up text: for each period, random letters over and over.
    letters = random.Random(1)
    texts = {n: "".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=n)) * (3 + 200 // n) for n in range(1, 201)}
    check_repeated_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def test_benchmark_matches(spark, docs, texts, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"long": texts[3], "short": "AB", "none": "!", "null": None, "part": " ".join((texts[5] or "").split()[2:20])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        w = word.findall(lower(text))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add(item)
    for block in (4 << 20, 300):  # one pass, and several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = by_id(decontamination.benchmark_matches(docs, benchmark))
        for i, text in texts.items():
            w, hit, named = word.findall(lower(text)), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if here := windows.get(tuple(w[k : k + n])):
                        hit |= set(range(k, k + n))
                        named |= here
            assert (found[i]["n_words"], sorted(found[i]["hits"]), found[i]["items"]) == (len(w), sorted(hit), sorted(named))


def test_tokens_match_the_libraries(docs, texts):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded = by_id(bpe.encode_texts(docs, f"{folder}/word_bpe_49k.json", decode=True))
    counted = by_id(token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model"))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (encoded[i]["ids"], encoded[i]["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
        assert counted[i]["n_tokens"] == len(pieces.encode(text or ""))


def test_shards_are_even_and_grow_with_few_moves(docs, texts):
    before, after = by_id(sharding.assign_shards(docs, 4)), by_id(sharding.assign_shards(docs, 5))
    slots = defaultdict(list)
    for row in before.values():
        slots[row["shard"]].append(row["slot"])
    assert sorted(map(len, slots.values())) == sorted(len(texts) // 4 + (s < len(texts) % 4) for s in range(4))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(before[i]["shard"] != after[i]["shard"] for i in texts) < 0.6 * len(texts)  # plain hashing moves four fifths


def test_quality_counts(docs, texts):
    found = by_id(quality.judge(docs, docs.where("doc_id < 40")))
    for i, text in texts.items():
        w = SPACED.findall(text or "")
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for j in range(3)}
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)
        )


def test_language_and_toxicity_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    spoken = language.document_languages(spark, medium_dir).where("held_out").join(docs, "doc_id").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in spoken) > 0.98 * len(spoken)
    scored = toxicity.document_toxicity(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(row["toxic"] == row["predicted"] for row in scored) > 0.9 * len(scored)


def test_disguised_insults_are_toxic_and_clean_words_are_not(spark):
    # Made-up sentences; the insults are learned as they are and looked for in other spellings.
    draw = random.Random(3)
    clean = "the train leaves at noon and we carry bread over hills while rain keeps falling on town gardens cloth worth studio lower".split()
    insults = ["idiot", "worthless", "stupid", "clown", "scum", "trash"]
    known = [(i, " ".join(draw.choices(clean, k=8) + [insults[i // 2 % 6]] * (i % 2)), i % 2) for i in range(600)]
    disguised = ["idxiot", "idiqot", "ixdixot", "ixdxixoxt", "worxthless", "woxrthlexss", "youworthless", "stuxpid", "sxtxuxpxixd", "cloxwn", "scxum", "traxsh"]
    unseen = [f"we carry {word} over hills" for word in disguised] + [f"we carry {word} over hills" for word in clean]
    docs = spark.createDataFrame([(i, t) for i, t, _ in known] + list(enumerate(unseen, 1000)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in known], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs, labels).where("doc_id >= 1000"))
    assert [t for i, t in enumerate(unseen, 1000) if (found[i]["toxicity"] >= toxicity.TOXIC) != (i < 1000 + len(disguised))] == []


def test_empty_tables_give_no_rows(no_docs):
    labels = no_docs.selectExpr("doc_id", "1 as toxic", "1 as quality")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        jaccard_join.jaccard_groups(no_docs),
        repeated_passages.remove_repeated_passages(no_docs),
        repeated_strings.remove_repeated_strings(no_docs),
        decontamination.benchmark_matches(no_docs, no_docs.selectExpr("doc_id as item_id", "text")),
        token_counts.count_tokens(no_docs, f"{folder}/piece_bpe_32k.model"),
        bpe.encode_texts(no_docs, f"{folder}/word_bpe_49k.json"),
        sharding.assign_shards(no_docs),
        quality.judge(no_docs, labels),
        language.identify_languages(no_docs),
        toxicity.score_toxicity(no_docs, labels),
    ):
        assert result.count() == 0
