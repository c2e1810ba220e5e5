-- The products with their places in the list.
SELECT unnest(names) AS product, generate_subscripts(names, 1)::INT AS list_place
FROM (
    SELECT ['Paracetamol', 'Ibuprofen', 'Amoxicillin', 'Vitamin', 'Omega', 'Lotion', 'Shampoo',
            'Cream', 'Serum', 'Antibiotic', 'Painkiller', 'Multivitamin'] AS names
)
