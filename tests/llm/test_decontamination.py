from churnwise.llm.decontamination import benchmark_leaks

QUESTION = "Natalia sold 48 clips to her friends in April, and then she sold half as many clips in May. How many did she sell?"


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_copies_and_new_parameters_are_found(spark, documents):
    docs = documents(
        [
            (1, "An exam. " + QUESTION + " Think well."),
            (2, "Robert sold 1,250 clips to her friends in June, and then she sold half as many clips in July. How many did she sell?"),
            (3, "They walked along the river in April and sold nothing at all to anyone, and then they went home."),
            (4, QUESTION.upper()),
        ]
    )
    found = {r.doc_id: r for r in benchmark_leaks(docs, items(spark, QUESTION)).collect()}
    assert {1, 2} <= set(found) and 3 not in found
    assert found[1].same_values and not found[2].same_values


def test_slots_must_be_consistent(spark, documents):
    question = "box 7 holds red balls while box 7 holds blue balls and box 7 holds green balls"
    docs = documents([(1, question.replace("7", "9")), (2, "box 1 holds red balls while box 2 holds blue balls and box 3 holds green balls")])
    assert {r.doc_id for r in benchmark_leaks(docs, items(spark, question)).collect()} == {1}


def test_every_common_run_of_eight_words_is_found(spark, documents):
    run = "alpha beta gamma delta epsilon zeta eta theta"
    docs = documents([(i, "other " * i + run) for i in range(6)])
    assert benchmark_leaks(docs, items(spark, run)).count() == 6


def test_units_are_slots(spark, documents):
    docs = documents([(1, "the tank holds 12 gallons of water when it is filled up to the top")])
    assert benchmark_leaks(docs, items(spark, "the tank holds 45 litres of water when it is filled up to the top")).count() == 1


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, QUESTION), (3, QUESTION)], "item_id long, text string")
    assert benchmark_leaks(odd_documents, benchmark).count() == 0
    assert benchmark_leaks(no_documents, benchmark).count() == 0
    assert benchmark_leaks(odd_documents, benchmark.limit(0)).count() == 0


def test_short_items_are_found_at_every_place(spark, documents):
    short = ["What is the capital of France?", "Which of these metals melts first?", "Define entropy", "name the longest river in western europe"]
    docs = documents([(10 * n + i, "other " * i + text + " and so on") for n, text in enumerate(short) for i in range(4)])
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items(spark, *short)).collect()}
    assert found == {(10 * n + i, n) for n in range(len(short)) for i in range(4)}


def test_a_part_of_an_item_is_found_at_every_place(spark, documents):
    docs = documents([(i, "other " * i + "alpha beta gamma delta epsilon zeta") for i in range(6)])
    assert benchmark_leaks(docs, items(spark, "alpha beta gamma delta epsilon zeta eta theta")).count() == 6


def test_copies_of_items_with_few_literal_words_are_found(spark, documents):
    sums, title = "Compute 12 + 35 - 8 + 41 - 6 + 9", "Which Famous Painter Lived In Southern Holland Before Rembrandt"
    docs = documents([(1, "Now: " + sums), (2, "See " + title.lower()), (3, sums.replace("35", "36").replace("6 +", "7 +")), (4, "Many Other Painters Lived In Northern Italy Before Then")])
    found = {(r.doc_id, r.item_id, r.share, r.same_values) for r in benchmark_leaks(docs, items(spark, sums, title)).collect()}
    assert found == {(1, 0, 1.0, True), (2, 1, 1.0, True)}
