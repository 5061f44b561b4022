import os
from collections import Counter

from churnwise.llm.language import LETTER_BITS, GramCounter, learn_profiles, with_language


def test_gram_counts_equal_brute_force():
    text = "Été, où? ab1ab  ab"
    expected = Counter()
    letters = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    for word in letters:
        edged = f"\0{word}\0"
        expected.update((c,) for c in word)
        expected.update(zip(edged, edged[1:]))
        expected.update(zip(edged, edged[1:], edged[2:]))
    numbers = Counter()
    for gram, n in expected.items():
        number = 0
        for letter in gram:
            number = (number << LETTER_BITS) | ord(letter)
        if gram[-1] != "\0" or len(gram) != 2:  # a pair belongs to its first letter or the edge before a word
            numbers[number] += n
    grams, counts = GramCounter().count(text)
    found = dict(zip(grams.tolist(), counts.tolist()))
    assert all(found.get(g) == n for g, n in numbers.items() if g >> 2 * LETTER_BITS or g < 1 << LETTER_BITS)


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    profiles = learn_profiles(docs.where("doc_id % 2 = 0"))
    assert set(profiles) == {"en", "fr", "de", "es"}
    rows = with_language(docs.where("doc_id % 2 = 1"), profiles).collect()
    assert sum(r.language.lang == r.lang for r in rows) > 0.97 * len(rows)


def test_odd_rows(odd_documents, no_documents):
    profiles = learn_profiles(odd_documents)
    found = {r.doc_id: r.language for r in with_language(odd_documents, profiles).collect()}
    assert {found[i].lang for i in (1, 2, 3)} == {"und"}
    assert found[4].lang == "en" and 0 <= found[4].score <= 1
    assert learn_profiles(no_documents) == {}
    assert {r.language.lang for r in with_language(odd_documents, {}).collect()} == {"und"}
