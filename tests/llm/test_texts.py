from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.frames import ODD_TEXTS, documents, invented_text
from tidemark.llm.languages import UNDETERMINED, identify_languages, language_prototypes, trigram_vectors, trigrams
from tidemark.llm.packing import pack_documents, plan_patterns
from tidemark.llm.queries import tokenizer_json
from tidemark.llm.token_counts import WORD_START, WordSplitter, count_tokens, ranked_vocabulary
from tidemark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def test_languages_are_told_apart_and_letterless_texts_are_not(spark):
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz", "cc": "éèçñüößœ"}
    random_ = random.Random(2)

    def text(lang):
        return " ".join("".join(random_.choices(letters[lang], k=5)) for _ in range(12))

    samples = [(text(lang), lang) for lang in letters for _ in range(15)] + [("abc", None), (None, "aa"), ("", "dd")]
    prototypes = language_prototypes(spark.createDataFrame(samples, "text string, lang string"))
    assert sorted(prototypes) == ["aa", "bb", "cc"]
    texts = [text(lang) for lang in letters] + [None, "", "12 + 3 = 15!", text("bb").upper()]
    rows = sorted(identify_languages(documents(spark, texts), prototypes).collect())
    assert [r.lang_pred for r in rows] == ["aa", "bb", "cc", *[UNDETERMINED] * 3, "bb"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[3].score == 0
    odd = identify_languages(documents(spark, ODD_TEXTS), prototypes)
    assert odd.count() == len(ODD_TEXTS)


def test_products_with_trigrams_add_up_to_those_with_profiles():
    numbers, other = trigrams("some words to bundle"), trigrams("other words")
    profile, prototype = trigram_vectors(numbers).sum(axis=0), trigram_vectors(other).sum(axis=0)
    assert np.isclose(profile @ prototype, (trigram_vectors(numbers) @ prototype).sum())


def test_toxic_words_are_learned_and_evidence_is_given(spark):
    words = [" ".join(invented_text(30, seed)) for seed in range(120)]
    texts = [f"{text} nastyword{'s' * (k % 2)} {text}" if k % 3 == 0 else text for k, text in enumerate(words)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(80)] + [(81, None), (999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    rows = score_toxicity(documents(spark, [*texts, *ODD_TEXTS]), model).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    for row in rows:
        assert (row.score >= 0.5) == (row.doc_id < len(texts) and row.doc_id % 3 == 0)
        assert 0 <= row.score <= 1 and row.evidence
    nothing = fit_toxicity(documents(spark, texts), labels.limit(0))
    assert {r.score for r in score_toxicity(documents(spark, texts), nothing).collect()} == {0.0}


def test_few_toxic_examples_are_enough(spark):
    words = [" ".join(invented_text(30, seed)) for seed in range(40)]
    texts = [f"{text} nastyword {text}" if k % 20 == 0 else text for k, text in enumerate(words)]
    labels = spark.createDataFrame([(k, int(k % 20 == 0)) for k in range(40)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels, neighbours=2)
    new = ["quite another nastyword here", words[3]]
    toxic, clean = sorted(score_toxicity(documents(spark, new), model).collect())
    assert toxic.score > 0.9 and sorted(toxic.evidence) == [0, 20] and clean.score < 0.5


def test_all_equally_near_examples_vote(spark):
    texts = ["same words"] * 20 + ["other words entirely"] * 5
    labels = spark.createDataFrame([(k, int(k < 5)) for k in range(25)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels, neighbours=3)
    same, empty = sorted(score_toxicity(documents(spark, ["same words", ""]), model).collect())
    assert abs(same.score - 5 / 20) < 1e-6 and abs(empty.score - 5 / 25) < 1e-6
    assert same.evidence == empty.evidence == [0, 1, 2]


def test_nearest_examples_are_found_exactly():
    random_ = np.random.default_rng(4)
    dense = random_.integers(1, 5, (2000, 40)) * (random_.random((2000, 40)) < np.linspace(0.01, 0.5, 40))
    dense[:, 39] += 1
    weights = random_.random(40) + 0.1
    rows, terms = np.nonzero(dense)
    sizes, ids = np.bincount(rows, minlength=2000), np.arange(2000)
    model = ToxicityModel([f"w{k}" for k in range(40)], weights, ids, ids > 0, sizes, terms, dense[rows, terms], 7)
    unit = dense * weights / np.linalg.norm(dense * weights, axis=1, keepdims=True)
    for row in dense[:200]:
        text = " ".join(f"w{k}" for k in np.repeat(np.arange(40), row))
        cosines = unit @ (row * weights) / np.linalg.norm(row * weights)
        least = np.sort(cosines)[-7]
        places, found = model.nearest(*model.vector(text))
        assert sorted(model.ids[places]) == np.flatnonzero(cosines >= least - 1e-6).tolist()
        assert np.allclose(found, cosines[model.ids[places]], atol=1e-6)


def test_scores_equal_brute_force(spark):
    texts = [" ".join(invented_text(12, seed % 25)[: 5 + seed % 8]) + (" nastyword" if seed % 4 == 0 else "") for seed in range(90)]
    labels = {k: int(k % 4 == 0) for k in range(60)}
    table = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    found = score_toxicity(documents(spark, texts), fit_toxicity(documents(spark, texts), table, neighbours=5)).collect()

    bags = [Counter(text.split()) for text in texts]
    toxic = sum(labels.values())
    weights = {}
    for word in set().union(*[bags[k] for k in labels]):
        held = [sum(word in bags[k] for k, label in labels.items() if label == which) for which in (0, 1)]
        rate = sum(held) / len(labels)
        lead = (held[1] + rate) / (toxic + 1) - (held[0] + rate) / (len(labels) - toxic + 1)
        error = (rate * (1 - rate) * (1 / toxic + 1 / (len(labels) - toxic))) ** 0.5
        rarity = np.log((len(texts) + 1) / (sum(word in bag for bag in bags) + 1)) + 1
        weights[word] = rarity * (max(lead - 2 * error, 0) + 0.001)
    vectors = [{word: n * weights[word] for word, n in bag.items() if word in weights} for bag in bags]

    def cosine(a, b):
        lengths = [sum(x * x for x in v.values()) ** 0.5 for v in (a, b)]
        return sum(x * b.get(word, 0) for word, x in a.items()) / (lengths[0] * lengths[1] or 1)

    for row in found:
        cosines = [cosine(vectors[row.doc_id], vectors[k]) for k in labels]
        votes = [1 / (1.01 - c) if c >= sorted(cosines)[-5] - 1e-6 else 0 for c in cosines]
        assert abs(row.score - sum(v for k, v in enumerate(votes) if labels[k]) / sum(votes)) < 1e-3


@pytest.fixture(scope="module")
def vocabulary():
    return ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_token_counts_equal_the_tokenizer(spark, vocabulary):
    entries = [("<unk>", -100.0), *[(f"<0x{b:02X}>", -100.0) for b in range(256)], *vocabulary]
    tokenizer = Tokenizer(models.Unigram(entries, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Replace(Regex(r"\s+"), " "), normalizers.Strip()])
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["The quick brown fox, again and again.", "Déjà vu 中文 🙂🙂 naïve", "internationalisation aaaaaaaaaaa", "", None, "  \n "]
    texts += [" ".join(invented_text(80, seed)) for seed in range(20)]
    counts = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), vocabulary).collect()}
    assert counts == {k: len(tokenizer.encode(text or "").ids) for k, text in enumerate(texts)}


def test_best_splits_equal_brute_force():
    scores = {"a": -2.0, "b": -2.0, "ab": -3.0, "ba": -4.0, "aba": -5.0, WORD_START: -1.0, WORD_START + "a": -3.0}
    splitter = WordSplitter(list(scores.items()))

    def best(text):
        if not text:
            return 0.0
        return max(scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores)

    for word in ("a", "ab", "aba", "abba", "babab"):
        assert splitter.best(word)[1] == best(WORD_START + word)
    assert splitter.best("é")[0] == 1 + len("é".encode())


def test_packing_loses_no_token(spark):
    tokenizer = tokenizer_json()
    texts = [*ODD_TEXTS, "Don't!! <|endoftext|>, A.B.C... \x85x", *[" ".join(invented_text(5 * k, k)) for k in range(1, 150)]]
    rows = pack_documents(documents(spark, texts), tokenizer, 2, length=256, with_ids=True).collect()
    encoder = Tokenizer.from_str(tokenizer)
    ids = {k: [*encoder.encode(text or "", add_special_tokens=False).ids, 2] for k, text in enumerate(texts)}
    found, sequences = {k: [] for k in ids}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(found[row.doc_id]) and row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert found == ids
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(map(len, ids.values())) > 0.97 * 256 * (len(sequences) - 1)


def test_repeated_rows_are_packed_each_on_its_own(spark):
    once = documents(spark, [" ".join(invented_text(6, k)) for k in range(30)]).coalesce(1)
    rows = pack_documents(once.union(once), tokenizer_json(), 2, length=128).collect()
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert len(rows) >= 60 and max(ends.values()) <= 128


def test_patterns_hold_the_demand_in_few_sequences():
    random_ = random.Random(3)
    demand = Counter()
    for _ in range(1000):  # full sequences cut at random, so that 1000 are enough
        cuts = sorted(random_.sample(range(1, 100), random_.randrange(5)))
        demand.update(end - start for start, end in zip([0, *cuts], [*cuts, 100], strict=True))
    plan = plan_patterns(demand, 100)
    held = {size: sum(p.pieces.get(size, 0) * p.sequences for p in plan) for size in demand}
    assert held == demand
    assert all(sum(size * n for size, n in p.pieces.items()) <= 100 for p in plan)
    assert sum(p.sequences for p in plan) <= 1010
    assert plan_patterns({}, 100) == []
