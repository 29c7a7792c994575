import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    uses_python_udf,
    split_words,
)
from tillscore.llm import queries
from tillscore.llm.line_templates import TemplateTreeConfig, drop_template_lines


def parse_line(line, loose):
    tokens = split_words(line)
    masked_tokens = [
        "<*>" if re.search("[0-9@/]", token) else token for token in tokens
    ]
    at_most_half_masked = 2 * sum(a != b for a, b in zip(tokens, masked_tokens)) <= len(
        tokens
    )
    if at_most_half_masked or any(map(str.isalpha, masked_tokens[0])):
        tokens = masked_tokens
    suffix_tokens = tokens[2:]
    leaf_key = (len(tokens), *tokens[:2])
    fields = [(leaf_key, position, token) for position, token in enumerate(tokens)]
    if loose and len(tokens) < 10:
        return fields, min(len(tokens) // 2, len(suffix_tokens))
    return fields, min(len(tokens) // 5, max(len(suffix_tokens) - 1, 0))


def count_texts_per_template(texts, loose):
    lines = [
        (text, line) for text in texts for line in text.split("\n") if split_words(line)
    ]
    support = Counter(
        field for _, line in lines for field in parse_line(line, loose)[0]
    )
    template_by_line = {}
    texts_by_template = defaultdict(set)
    for text, line in lines:
        fields, max_variable_fields = parse_line(line, loose)
        min_fixed_support = sorted(support[field] for field in fields)[
            max_variable_fields
        ]
        template_by_line[line] = tuple(
            field for field in fields if 2 * support[field] > min_fixed_support
        )
        texts_by_template[template_by_line[line]].add(text)
    return {
        line: texts_by_template[template] for line, template in template_by_line.items()
    }


def remove_templates_reference(texts):
    strict_matches = count_texts_per_template(texts, loose=False)
    loose_matches = count_texts_per_template(texts, loose=True)

    def should_keep_line(text, line):
        matching_texts = strict_matches.get(line, ())
        if 2 <= len(matching_texts) < 5 and len(split_words(line)) > 50:
            return text == min(matching_texts, key=texts.index)
        return len(matching_texts) < 5 and len(loose_matches.get(line, ())) < 50

    return [
        "\n".join(line for line in text.split("\n") if should_keep_line(text, line))
        for text in texts
    ]


def get_cleaned_texts(docs, **settings):
    rows = drop_template_lines(docs, TemplateTreeConfig(**settings)).collect()
    return [row.text for row in sorted(rows)]


def generate_template_lines(num_words, variable_positions, num_lines):
    words = generate_text(f"notice {num_words}", num_words).split()
    return [
        " ".join(
            (
                word + generate_text(f"{n} {position}", 3).replace(" ", "")
                if position in variable_positions
                else word
            )
            for position, word in enumerate(words)
        )
        for n in range(num_lines)
    ]


def test_query_matches_reference_implementation(spark, data_dir, sample_documents):
    texts = [sample_documents[doc_id]["text"] for doc_id in sorted(sample_documents)]
    result_df = queries.texts_without_boilerplate(spark, data_dir)
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == remove_templates_reference(texts)
    assert 0.95 < sum(len(row.text) for row in rows) / sum(map(len, texts)) < 1
    assert not uses_python_udf(result_df)


def test_drops_templates_with_variable_fields_and_preserves_other_lines(spark):
    names = generate_text("names", 6).split()
    passage = generate_text("shared passage", 80)
    bodies = [
        f"{generate_text(n)}\n\n  {n} {n + 1} {n + 2}\nIt was {generate_text(n, 5)}\r"
        for n in range(6)
    ]
    texts = [
        f"Page {n} of 6\nPosted by {name} in the forum\n{bodies[n]}\n{passage} {name}\n"
        f"Write to  {name}@example.com today "
        for n, name in enumerate(names)
    ]
    assert get_cleaned_texts(create_documents_df(spark, texts)) == bodies


def test_drops_long_template_with_three_scattered_variable_words(spark):
    assert (
        get_cleaned_texts(
            create_documents_df(spark, generate_template_lines(60, (10, 30, 50), 1000))
        )
        == [""] * 1000
    )


@pytest.mark.parametrize("length", [20, 500])
def test_template_allows_at_most_one_fifth_variable_tokens(spark, length):
    variable_positions = range(4, length, 5)
    assert (
        get_cleaned_texts(
            create_documents_df(
                spark, generate_template_lines(length, variable_positions, 5)
            )
        )
        == [""] * 5
    )
    texts = generate_template_lines(length, [3, *variable_positions], 5)
    assert get_cleaned_texts(create_documents_df(spark, texts)) == texts


def test_duplicate_rows_match_the_same_template_as_other_rows(spark):
    docs = create_documents_df(spark, generate_template_lines(40, (10, 20, 30), 5))
    assert get_cleaned_texts(docs.union(docs.filter("doc_id = 0"))) == [""] * 6


def test_keeps_only_first_occurrence_of_infrequent_long_line(spark):
    two_copies = [generate_text("pair", 51)] * 2
    four_variants = generate_template_lines(70, (9, 40), 4)
    five_variants = generate_template_lines(80, (9,), 5)
    shorter_lines = [generate_text("shorter", 50)] * 4
    lines = [*two_copies, *four_variants, *five_variants, *shorter_lines]
    texts = [f"{generate_text(n)}\n{line}" for n, line in enumerate(lines)]
    unchanged_ids = {0, 2, 11, 12, 13, 14}
    expected = [
        text if n in unchanged_ids else generate_text(n) for n, text in enumerate(texts)
    ]
    assert get_cleaned_texts(create_documents_df(spark, texts)) == expected


def test_masks_any_number_of_values_after_leading_word(spark):
    table_lines = [f"{n} apples 1{n} 2{n}\n| {n} 1{n} 2{n}" for n in range(5)]
    texts = [
        f"Updated 2024-03-1{n} 10:0{n}\n{lines}\nPage {n} / 9"
        for n, lines in enumerate(table_lines)
    ]
    assert get_cleaned_texts(create_documents_df(spark, texts)) == table_lines


def test_frequent_short_template_allows_half_variable_tokens(spark):
    # The bylines and author names are synthetic.
    bodies = [
        f"It was {generate_text(n, 5)}"
        + (f"\nAsk for {generate_text(n, 1)}" if n else "")
        for n in range(50)
    ]
    texts = [
        f"Posted by {generate_text(n, 1)}\n{body}\nPosted by {generate_text(n, 2)} in the forum"
        for n, body in enumerate(bodies)
    ]
    assert get_cleaned_texts(create_documents_df(spark, texts)) == bodies


def test_duplicate_texts_and_repeated_lines_within_a_text_count_once(spark):
    texts = (
        [generate_text("copied")] * 9
        + ["chorus line\n" * 9]
        + [f"rare\n{generate_text(n)}" for n in range(4)]
    )
    assert get_cleaned_texts(create_documents_df(spark, texts)) == texts


def test_keep_first_preserves_template_in_first_text_and_its_duplicates(spark):
    texts = [f"Visitor number {n}" for n in (0, 1, 2, 3, 4, 0)]
    assert get_cleaned_texts(create_documents_df(spark, texts), keep_first=True) == [
        texts[0],
        *[""] * 4,
        texts[0],
    ]


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    rows = drop_template_lines(awkward).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        row[:5] for row in awkward.collect()
    )
    for row in rows:
        assert (row.n_dropped, row["lines"], row["c`d"]) == (0, "mine", "mine")
        assert row.n_lines == (0 if row.text is None else row.text.count("\n") + 1)
    assert drop_template_lines(no_documents).count() == 0
