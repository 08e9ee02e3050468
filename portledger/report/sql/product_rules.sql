-- The built-in rules. A text must contain one of `any_of`, and `also`.
SELECT *
FROM (VALUES
    (1, ['APEROL'], '', 'APERITIVO APEROL'),
    (2, ['SANGRIA KIRKLAND'], '', 'SANGRIA KIRKLAND'),
    (3, ['MIMOSA KIRKLAND'], '', 'MIMOSA KIRKLAND'),
    (4, ['JINRO'], '', 'BEBIDA JINRO (SOJU)'),
    (5, ['PREPARACION FERMENTADA'], 'MANZANA', 'FERMENTADA DE MANZANA'),
    (6, ['BEBIDA ALCOHOLICA NATURAL A BASE DE MALTA'], '', 'BEBIDA BASE MALTA'),
    (7, ['SANGRIA'], '', 'SANGRIA'),
    (8, ['TEQUILA'], '', 'TEQUILA'),
    (9, ['SAKE', 'VINO DE ARROZ'], '', 'SAKE / VINO ARROZ'),
    (10, ['SIDRA'], '', 'SIDRA'),
    (11, ['CHIVAS'], '', 'WHISKY CHIVAS REGAL'),
    (12, ['STELLA ROSA'], '', 'BEBIDA STELLA ROSA'),
    (13, ['VERDI'], '', 'FERMENTADA ESPUMOSA VERDI'),
    (14, ['MOSCATO'], '', 'MOSCATO'),
    (15, ['APERITIVO'], '', 'APERITIVO (OTROS)'),
    (16, ['ALCOHOL ETILICO'], '', 'ALCOHOL ETILICO'),
    (17, ['AGUARDIENTE'], '', 'AGUARDIENTE')
) AS rules (rule_no, any_of, also, label)
