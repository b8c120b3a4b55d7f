"""DataFrame operators: audits, cleaning, sales, customer, product and category reports."""
