import hashlib

from churnwise.llm.line_dedup import drop_repeated_lines, line_report


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_the_first_document_keeps_a_line(documents):
    docs = documents(
        [
            (3, "  The Same long LINE\nown line of three"),
            (1, "the same long line\t\nthe same long line\nshort"),
            (2, "short\nthe same long line"),
        ]
    )
    rows = {r.doc_id: r for r in line_report(docs).collect()}
    assert [rows[i].n_dropped for i in (1, 2, 3)] == [0, 1, 1]
    assert rows[2].kept_sha256 == digest("short")
    assert rows[3].kept_sha256 == digest("own line of three")


def test_letters_beyond_ascii_keep_their_case(documents):
    docs = documents([(1, "ÉCOLE ÉCOLE école"), (2, "école école école"), (3, "ÉCOLE école École".swapcase()), (4, "École ÉCOLE École")])
    assert sum(r.n_dropped for r in line_report(docs).collect()) == 0


def test_a_line_in_most_documents_spans_many_ranges(spark, documents):
    docs = documents([(i, f"everyone has this line\nbut {i} is only here") for i in range(500)])
    rows = {r.doc_id: r for r in line_report(docs.repartition(7)).collect()}
    assert rows[0].n_dropped == 0
    assert all(rows[i].n_dropped == 1 for i in range(1, 500))


def test_many_lines_use_several_words_of_the_bitmap(documents):
    lines = [f"line number {i:04d}" for i in range(300)]
    rows = {r.doc_id: r for r in line_report(documents([(1, "\n".join(lines[::3])), (2, "\n".join(lines))])).collect()}
    assert rows[2].n_dropped == 100
    assert rows[2].kept_sha256 == digest("\n".join(x for i, x in enumerate(lines) if i % 3))


def test_odd_rows(odd_documents, no_documents):
    rows = line_report(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_dropped == 0 for r in rows)
    assert line_report(no_documents).count() == 0
    kept = drop_repeated_lines(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(r.doc_id, r.text) for r in odd_documents.collect()}
