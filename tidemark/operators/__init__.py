"""General DataFrame operators; the claims model is declared on top of them."""
