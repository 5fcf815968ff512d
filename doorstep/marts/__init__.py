"""The daily order and product marts, their monthly views and the reports built on them."""
