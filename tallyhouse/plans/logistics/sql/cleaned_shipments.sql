-- uses: typed_shipments
SELECT DISTINCT * FROM typed_shipments
