"""DataFrame -> DataFrame building blocks: text, lexicon, Naive Bayes, posts, quality."""
