"""Operators for preparing language-model training data at corpus scale.

Archives, quality scores and rules, URL filters, language-model scores,
duplicate passages and documents, pseudonyms, benchmark decontamination and
token encoding.  Every operator takes a DataFrame and column names, reads only
the columns it is given and leaves other columns alone.
"""
