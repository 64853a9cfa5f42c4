"""Preparing text corpora for training language models.

Every module is one operator on DataFrames of documents, pages or messages:

    decontaminate   passages of evaluation sets inside documents
    url_filter      allow or block pages by host rules and a model of their URLs
    jaccard_join    groups of documents with nearly the same word shingles
    chat_quotes     quoted replies linked to the messages they quote
    token_files     token ids in files that give any token without decoding the rest
    language        language of a text by the code length of its bytes
    quality         quality score of a text
    winnowing       fingerprints that keep matching after edits
    mixing          copies of documents so that sources reach target weights
    disclosure      personal data, and words that give it away
    collocations    phrases whose words belong together
    ball_search     the documents that share the most with query texts
    simhash         near copies by fingerprints that differ in a few bits

``jobs`` applies them to a folder of tables.
"""
