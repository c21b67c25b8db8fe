"""DataFrame -> DataFrame transformations: pages, orders, lines, merges, sellers,
billing, ledgers, tokens, browsing and monitoring."""
