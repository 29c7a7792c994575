import random
from collections import Counter

import pytest

from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support import read_table
from tillscore.llm import quality, queries

# Synthetic low-quality texts, keyed by the rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 20)} {generate_text(3)} {generate_text(2, 20)}",
    "odd_word_length": " ".join(word * 6 for word in generate_text(4).split()),
    "many_symbols": generate_text(5).replace(" ", "# "),
    "few_letters": generate_text(6) + " " + generate_text(6, 30, "0123456789"),
    "shouting": generate_text(7).upper(),
    "repeated_lines": "".join(
        f"{generate_text(n, 5)}\n{generate_text(8, 5)}\n" for n in range(10, 20)
    ),
    "small_vocabulary": " ".join(
        random.Random(0).choices(generate_text(9, 9).split(), k=60)
    ),
    "mostly_bullets": "\n".join(f"- {generate_text(n, 12)}" for n in range(20, 26)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 12)}..." for n in range(30, 36)),
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_actual_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text("clean"),
        generate_text("brief", 20),
        generate_text("twice", 10).upper(),
    ]
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    return quality.write_ledger(
        quality.build_ledger(create_documents_df(spark, texts)), path
    )


def test_query_matches_reference_metrics_and_labels(spark, data_dir, sample_documents):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, doc in sample_documents.items():
        row = rows_by_id[doc_id]
        assert get_actual_metrics(row) == compute_expected_metrics(doc["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_table(data_dir, "labels")
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    ) > 0.97 * len(labels)


def test_ngrams_and_lines_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n"], k=rng.randint(0, 24)))
        for _ in range(300)
    ]
    for row in quality.build_ledger(
        create_documents_df(spark, texts).coalesce(1)
    ).collect():
        assert get_actual_metrics(row) == compute_expected_metrics(texts[row.doc_id])


def test_each_rule_violation_sets_its_own_bit(ledger):
    rows = sorted(quality.apply_policy(ledger).collect())
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.RULES}
    failure_masks = [row.failed_rules & quality.STANDARD_POLICY.mask for row in rows]
    assert failure_masks == [
        *map(rule_masks.get, LOW_QUALITY_TEXTS),
        0,
        0,
        rule_masks["too_short"] | rule_masks["shouting"],
    ]
    assert [row.kept for row in rows] == [not mask for mask in failure_masks]


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.collect()
    policy_mask = quality.STANDARD_POLICY.mask
    ablations_by_rule = {
        row.rule: row for row in quality.compute_rule_ablations(ledger).collect()
    }
    for rule in quality.RULES:
        rule_mask = 1 << rule.bit
        toggled_mask = policy_mask ^ rule_mask
        changed_rows = [
            r
            for r in rows
            if bool(r.failed_rules & policy_mask) != bool(r.failed_rules & toggled_mask)
        ]
        failure_count = sum(bool(row.failed_rules & rule_mask) for row in rows)
        expected = (
            bool(policy_mask & rule_mask),
            failure_count,
            len(changed_rows),
            sum(row.n_words for row in changed_rows),
        )
        assert ablations_by_rule[rule.name][1:5] == expected
    assert ablations_by_rule["shouting"].fails_with & policy_mask == 1


def test_compares_policies_without_reading_texts(ledger):
    changes = quality.compare_policies(
        ledger, quality.STANDARD_POLICY, quality.STRICT_POLICY
    ).collect()
    assert {row[:3] for row in changes} == {
        (False, False, 11),
        (True, False, 1),
        (True, True, 1),
    }


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    rows = quality.build_ledger(awkward).collect()
    expected = Counter(
        (row.doc_id, compute_expected_metrics(row.text)) for row in awkward.collect()
    )
    assert Counter((row.doc_id, get_actual_metrics(row)) for row in rows) == expected
    assert {
        row.failed_rules & quality.STANDARD_POLICY.mask
        for row in rows
        if not row.n_words
    } == {1}
    assert (
        quality.compute_rule_ablations(quality.build_ledger(no_documents)).count() == 0
    )
