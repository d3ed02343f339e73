-- Each raw field and the header that names it in a sheet.
FROM (VALUES
    ('sql_cadastro', 'N° do Cadastro (SQL)'),
    ('nome_logradouro', 'Nome do Logradouro'),
    ('numero', 'Número'),
    ('complemento', 'Complemento'),
    ('bairro', 'Bairro'),
    ('referencia', 'Referência'),
    ('cep', 'CEP'),
    ('natureza_transacao', 'Natureza de Transação'),
    ('valor_transacao', 'Valor de Transação (declarado pelo contribuinte)'),
    ('data_transacao', 'Data de Transação'),
    ('valor_venal_referencia', 'Valor Venal de Referência'),
    ('proporcao_transmitida_pct', 'Proporção Transmitida (%)'),
    ('valor_venal_proporcional', 'Valor Venal de Referência (proporcional)'),
    ('base_calculo', 'Base de Cálculo adotada'),
    ('tipo_financiamento', 'Tipo de Financiamento'),
    ('valor_financiado', 'Valor Financiado'),
    ('situacao_sql', 'Situação do SQL'),
    ('area_terreno_m2', 'Área do Terreno (m2)'),
    ('testada_m', 'Testada (m)'),
    ('fracao_ideal', 'Fração Ideal'),
    ('area_construida_m2', 'Área Construída (m2)'),
    ('uso_iptu_codigo', 'Uso (IPTU)'),
    ('uso_iptu_descricao', 'Descrição do uso (IPTU)'),
    ('padrao_iptu_codigo', 'Padrão (IPTU)'),
    ('padrao_iptu_descricao', 'Descrição do padrão (IPTU)'),
    ('acc_iptu', 'ACC (IPTU)')
) AS fields (field, header)
