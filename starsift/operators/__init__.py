"""DataFrame-to-DataFrame transforms.

The data can be heavily skewed: one bank, app, id or text may account for a third of all rows. Review-level
rows are therefore pre-aggregated before a shuffle on such a key, and windows partitioned by bank run only
over aggregates.

Parameter names indicate the expected columns: ``scored`` reviews have a sentiment label and score,
``classified`` reviews also have a signed sentiment and a class, ``tagged`` reviews have themes, ``analyzed``
reviews have all of these, and ``tokenized`` reviews have keyword tokens.
"""
