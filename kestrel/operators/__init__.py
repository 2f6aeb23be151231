"""DataFrame-to-DataFrame building blocks.

``pageviews`` and ``terms`` answer questions about an hour of page views,
``sketches`` gives bounded-memory approximations, ``averages`` handles keyed
values, ``matches`` and ``model`` cover match features and the forest, and
``predictions`` reads and audits the prediction store.
"""
