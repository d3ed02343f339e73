-- One row: each abbreviated kind of neighborhood and its full word.
SELECT [
    'CJTO CONJUNTO', 'CONJ CONJUNTO', 'NCL NUCLEO', 'ST SETOR', 'LT LOTEAMENTO', 'CHAC CHACARA',
    'CH CHACARA', 'PQE PARQUE', 'PQ PARQUE', 'JARD JARDIM', 'JD JARDIM', 'VL VILA', 'V VILA'
] AS rules
