"""Text corpus preparation for language model training.

| module         | purpose                                                              |
| -------------- | -------------------------------------------------------------------- |
| `quality`      | scores document quality with ordinal regression on hashed text       |
| `copies`       | finds exact duplicates using collision-free block ids                |
| `jaccard`      | finds near-duplicates with a similarity join on word shingles        |
| `fingerprints` | fingerprints and matches documents by their spot signatures          |
| `credentials`  | detects secrets and separates copied examples from live keys         |
| `privacy`      | detects PII and the context words that indicate it                   |
| `mixing`       | upsamples and downsamples sources to reach target weights            |
| `packing`      | packs documents into training sequences, separating duplicates       |
| `sharding`     | assigns rows to shards in a weighted hierarchy of regions and racks  |
| `warc`         | writes and reads web archives as tables of chunks                    |

A documents table has the columns ``doc_id`` (an integer) and ``text``; mixing and packing
also read ``source``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- every row is a document, even if its id is null or duplicated;
- operators that add columns or filter rows preserve all other columns regardless of name,
  and an added column overwrites any existing column of the same name;
- an empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
