"""Operators for preparing language-model training data: near-duplicate and
repeated-passage removal, decontamination, personal-data surrogates, quality,
toxicity and language-model scoring, URL rules and tokenisation."""
