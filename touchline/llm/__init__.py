"""Preparation of text corpora for language-model training, as Spark jobs.

Quality rules, toxicity and language scoring, near-duplicate search over texts
and vectors, URL rules, mixing of sources, chat rendering, a hidden Markov
language model and byte-pair encoding. ``jobs`` holds one ready-made job for
each of them.
"""
