"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` and follow these rules:

* Null text is treated as an empty string, and long texts are never truncated.
* ``doc_id`` may be null or duplicated. Rows with equal ``doc_id`` and ``text`` get the same result.
* Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
* Other columns pass through, unless overwritten by an output column with the same name.
* Empty input produces an empty DataFrame with the usual output schema.
"""
