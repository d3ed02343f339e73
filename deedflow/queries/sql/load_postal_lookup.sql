SELECT trimmed[1] AS cep, trimmed[2] AS logradouro, trimmed[3] AS lado, trimmed[4] AS bairro,
    trimmed[5] AS id_cidade, trimmed[6] AS id_bairro
FROM ${postal_records}
WHERE cep <> ''
