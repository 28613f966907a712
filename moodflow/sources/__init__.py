"""Readers and writers: stored tables, CSV archives and corpora, lexicon files, landed JSON."""
