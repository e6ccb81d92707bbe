-- Target after a full run: exactly the conformed extract.
SELECT * FROM {{_conformed_stock_attributes}}
