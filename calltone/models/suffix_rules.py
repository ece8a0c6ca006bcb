"""Lemmatize out-of-vocabulary words with suffix rules learned from the word forms table.

An *edit* drops some letters from the end of a token and appends others. Each known form votes for
its edit under every suffix that covers the dropped letters. A token gets the edit with the most
votes under its longest suffix that has any votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    lower,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
)

from calltone.functions.text import strip_boilerplate, tokenize
from calltone.operators.balance import as_lookup
from calltone.operators.cleaning import MIN_TOKEN_LETTERS
from calltone.operators.ranking import top_per_group
from calltone.sources.scratch import materialize


@dataclass(frozen=True)
class SuffixRules:
    """Training ``examples`` with their edits, and the top two ``rules`` per suffix by vote count."""

    examples: DataFrame
    rules: DataFrame
    longest_ending: int

    @classmethod
    def learn(cls, word_forms: DataFrame) -> SuffixRules:
        """Learn rules from all word forms. A lemma that is not listed as a token maps to itself."""
        forms = word_forms.select("token", "lemma")
        base_forms = (
            forms.select(col("lemma").alias("token"), "lemma")
            .distinct()
            .join(forms, "token", "anti")
        )
        lengths = sequence(lit(0), least(F.length("token"), F.length("lemma")))
        prefix_length = (
            size(F.filter(lengths, lambda n: left("token", n) == left("lemma", n))) - 1
        )
        edit = expr(
            "struct(length(token) - shared AS dropped, substr(lemma, shared + 1) AS appended)"
        )
        training_pairs = forms.union(base_forms).withColumn("shared", prefix_length)
        examples = materialize(training_pairs.select("token", edit.alias("edit")))
        votes = (
            examples.select(
                "edit",
                _explode_suffixes(greatest("edit.dropped", lit(1)), F.length("token")),
            )
            .groupBy("ending", "edit")
            .agg(count("*").alias("votes"))
        )
        # Two rules are enough: holding out one example can promote the runner-up, but never a third edit.
        rules = materialize(
            top_per_group(votes, ["ending"], [desc("votes"), "edit"], 2).drop(
                "position"
            )
        )
        return cls(
            examples, rules, examples.agg(F.max(F.length("token"))).first()[0] or 0
        )

    def guess(self, tokens: DataFrame) -> DataFrame:
        """Add ``guessed_lemma`` to a materialized table of distinct ``token`` values.

        A token's own example is excluded, so predictions for known tokens are leave-one-out. Ties are
        broken by fewest dropped letters, then by appended text in ascending order. A token is left
        unchanged if none of its suffixes has a vote, or if the edit would produce an empty string.
        """
        own_edits = tokens.select("token").join(
            self.examples.toDF("token", "own_edit"), "token", "left"
        )
        suffixes = _explode_suffixes(
            lit(1), least(F.length("token"), lit(self.longest_ending))
        )
        best_edits = (
            own_edits.select("*", suffixes)
            .join(as_lookup(self.rules), "ending")
            .withColumn("votes", expr("votes - int(edit <=> own_edit)"))
            .filter("votes > 0")
            .groupBy("token")
            .agg(
                F.min(struct(-F.length("ending"), -col("votes"), "edit"))["edit"].alias(
                    "edit"
                )
            )
        )
        edited_token = expr(
            "nullif(left(token, length(token) - edit.dropped) || edit.appended, '')"
        )
        with_edits = tokens.join(best_edits, "token", "left")
        return with_edits.withColumn(
            "guessed_lemma", coalesce(edited_token, "token")
        ).drop("edit")


def build_vocabulary(turns: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return each token retained by cleaning, with its ``occurrences``, ``is_listed`` flag and lemmas.

    ``lemma`` comes from ``word_forms`` where available and falls back to ``guessed_lemma``.
    """
    tokens = (
        turns.select(lower("text").alias("text"))
        .select(explode(tokenize(strip_boilerplate(col("text")))).alias("token"))
        .filter(F.length("token") >= MIN_TOKEN_LETTERS)
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
        .join(word_forms.select("token", "lemma", "is_stop"), "token", "left")
        .filter("is_stop IS NOT TRUE")
    )
    return (
        SuffixRules.learn(word_forms)
        .guess(materialize(tokens))
        .select(
            "token",
            "occurrences",
            isnotnull("lemma").alias("is_listed"),
            "guessed_lemma",
            coalesce("lemma", "guessed_lemma").alias("lemma"),
        )
    )


def extended_forms(word_forms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extend the word forms with the unlisted tokens from ``build_vocabulary``, as non-stop words."""
    unlisted = vocabulary.filter("NOT is_listed").select("token", "lemma", lit(False))
    return word_forms.select("token", "lemma", "is_stop").union(unlisted)


def held_out_accuracy(vocabulary: DataFrame) -> DataFrame:
    """Return one row with the known token count and the accuracy of the rules and of a no-op baseline."""
    return vocabulary.filter("is_listed").agg(
        count("*").alias("listed_tokens"),
        expr("avg(int(guessed_lemma = lemma)) AS right_when_guessed"),
        expr("avg(int(token = lemma)) AS right_when_unchanged"),
    )


def _explode_suffixes(min_length: Column, max_length: Column) -> Column:
    lengths = when(min_length <= max_length, sequence(min_length, max_length))
    return explode(transform(lengths, lambda length: right("token", length))).alias(
        "ending"
    )
