"""Analytics jobs over the collected posts.

Each job reads the snapshots, usually deduplicated to the latest row per post, and passes them to
a DataFrame transformation. The transformations work on any posts table, such as the one
maintained by ``upsert_posts``.
"""
