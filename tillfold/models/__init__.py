"""Statistical models of demand, stores, cardholders and promotions."""
