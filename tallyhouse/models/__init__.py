"""Statistical models of sales, margins and customers, fitted from the fact table."""
