"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is one SELECT over the landed tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark
jobs. The shared text rules are written once as SQL fragments below.
"""

from __future__ import annotations

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR lower({_strip(x)}) IN ('', 'nan', 'none', 'null', 'nat'))"


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _date(x: str, min_year: bool = True) -> str:
    t = _strip(x)
    time = r"([ T]\d{1,2}:\d{2}(:\d{2})?)?"
    d = (f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{time}') "
         f"THEN try_strptime(regexp_extract({t}, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), '%d/%m/%Y')::DATE "
         f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}{time}') "
         f"THEN try_strptime(regexp_extract({t}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '%Y-%m-%d')::DATE END)")
    return f"(CASE WHEN year({d}) >= 1900 THEN {d} END)" if min_year else d


def _money(x: str) -> str:
    t = f"regexp_replace(regexp_replace(replace({x}, 'R$', ''), '{_WS}', '', 'g'), '[^0-9,.\\-]', '', 'g')"
    txt = (f"(CASE WHEN contains({t}, ',') THEN replace(replace({t}, '.', ''), ',', '.') "
           f"WHEN length({t}) - length(replace({t}, '.', '')) >= 2 THEN replace({t}, '.', '') ELSE {t} END)")
    return f"round(TRY_CAST({txt} AS DECIMAL(38,12)), 2)::DECIMAL(18,2)"


def _fees(x: str) -> str:
    t = f"replace(replace(regexp_replace(replace({x}, 'R$', ''), '{_WS}', '', 'g'), '.', ''), ',', '.')"
    v = f"TRY_CAST({t} AS DECIMAL(38,12))"
    return f"coalesce((trunc({v} * 100) / 100)::DECIMAL(18,2), 0::DECIMAL(18,2))"


def _mail_key_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[A-Za-z0-9]+(-[A-Za-z0-9]+)+'), false)"


MAIL_CREDITOR = "VIVENDA URBANA EMPREENDIMENTOS S.A."

# Treated mail snapshot: key, reasons and outcome of every line.
MAIL_TREAT_CREDITOR_SQL = f"""
WITH b AS (
  SELECT line_no,
         CASE WHEN {_blank('numero_contrato')} OR {_blank('parcela')} THEN NULL
              ELSE {_strip('numero_contrato')} || '-' || {_strip('parcela')} END AS chave,
         {_digits('cpfcnpj_cliente')} AS cpfcnpj, {_blank('cpfcnpj_cliente')} AS no_tax,
         {_date('vencimento')} AS vencimento, {_money('valor')} AS valor,
         upper({_strip('status_titulo')}) AS status_titulo, upper({_strip('tipo_parcela')}) AS tipo_parcela
  FROM mail_feed),
r AS (
  SELECT *, list_filter([CASE WHEN chave IS NULL THEN 'CHAVE_VAZIA' END,
                         CASE WHEN no_tax THEN 'CPFCNPJ_AUSENTE' END,
                         CASE WHEN vencimento IS NULL THEN 'VENCIMENTO_AUSENTE' END], lambda x: x IS NOT NULL) AS reasons
  FROM b),
f AS (SELECT chave, min(line_no) AS first_line FROM r WHERE len(reasons) = 0 GROUP BY chave)
SELECT r.line_no, r.chave, r.cpfcnpj, r.vencimento, r.valor, r.status_titulo, r.tipo_parcela,
       CASE WHEN len(r.reasons) > 0 THEN 'invalid' WHEN r.line_no > f.first_line THEN 'duplicate' ELSE 'kept' END AS outcome,
       r.reasons
FROM r LEFT JOIN f ON r.chave = f.chave AND len(r.reasons) = 0
"""

_MAIL_LEDGER_BASE = f"""
  SELECT movimentacoes_id, {_strip('parcela')} AS chave, {_date('vencimento')} AS venc, status_titulo, campanha_id,
         list_filter([
           CASE WHEN {_blank('parcela')} THEN 'CHAVE_VAZIA'
                WHEN NOT {_mail_key_ok(_strip('parcela'))} THEN 'CHAVE_FORMATO_INVALIDO' END,
           CASE WHEN {_blank('cpfcnpj_cliente')} THEN 'VAZIO_CPFCNPJ_CLIENTE' END,
           CASE WHEN {_blank('numero_contrato')} THEN 'VAZIO_NUMERO_CONTRATO' END,
           CASE WHEN {_blank('parcela')} THEN 'VAZIO_PARCELA' END,
           CASE WHEN {_blank('vencimento')} THEN 'VAZIO_VENCIMENTO' END,
           CASE WHEN {_blank('valor')} THEN 'VAZIO_VALOR' END,
           CASE WHEN NOT {_blank('vencimento')} AND {_date('vencimento')} IS NULL THEN 'VENCIMENTO_INVALIDO' END
         ], lambda x: x IS NOT NULL) AS r0, cpfcnpj_cliente, valor
  FROM ledger_moves
  WHERE upper({_strip('credor')}) = '{MAIL_CREDITOR}' AND status_mov IN (0, 1)
    AND upper({_strip('origem')}) IN ('C', 'I')
"""

# Treated mail ledger extract: reasons and outcome of every movement.
MAIL_TREAT_LEDGER_SQL = f"""
WITH b AS ({_MAIL_LEDGER_BASE}),
d AS (SELECT chave, count(*) AS n FROM b WHERE len(r0) = 0 GROUP BY chave)
SELECT b.movimentacoes_id, b.chave, b.venc AS vencimento, b.status_titulo, b.campanha_id,
       CASE WHEN len(b.r0) = 0 AND d.n >= 2 THEN 'invalid' WHEN len(b.r0) > 0 THEN 'invalid' ELSE 'valid' END AS outcome,
       CASE WHEN len(b.r0) = 0 AND d.n >= 2 THEN ['CHAVE_DUPLICADA'] ELSE b.r0 END AS reasons
FROM b LEFT JOIN d ON b.chave = d.chave
"""

# Mail intake: eligible, unblocked, aged creditor items the valid ledger lacks, with their route.
MAIL_INTAKE_SQL = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
cx AS (
  SELECT c.*, t.nome, t.numero_contrato, t.parcela, t.empreendimento FROM c JOIN (
    SELECT line_no, {_strip('nome_razao_social')} AS nome, {_strip('numero_contrato')} AS numero_contrato,
           {_strip('parcela')} AS parcela, {_strip('empreendimento')} AS empreendimento FROM mail_feed) t
  USING (line_no)),
st AS (SELECT * FROM cx WHERE status_titulo = 'EM ABERTO'
       AND tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
aged AS (SELECT cpfcnpj FROM st GROUP BY cpfcnpj
         HAVING max(DATE '2026-11-30' - vencimento) >= 90),
blk AS (SELECT DISTINCT {_digits('documento')} AS id FROM blocked_debtors WHERE length({_digits('documento')}) > 0),
jud AS (SELECT DISTINCT {_digits('cpf_cnpj')} AS id FROM judicial_cases WHERE length({_digits('cpf_cnpj')}) = 11),
lv AS (SELECT chave FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid')
SELECT st.chave, st.cpfcnpj, st.nome AS nome_razao_social, st.numero_contrato, st.parcela, st.vencimento,
       st.valor, st.empreendimento, st.tipo_parcela,
       CASE WHEN length(st.cpfcnpj) = 11 AND st.cpfcnpj IN (SELECT id FROM jud) THEN 'judicial'
            ELSE 'extrajudicial' END AS route
FROM st
WHERE st.cpfcnpj IN (SELECT cpfcnpj FROM aged)
  AND st.cpfcnpj NOT IN (SELECT id FROM blk)
  AND st.chave NOT IN (SELECT chave FROM lv WHERE chave IS NOT NULL)
"""

# Mail intake from delivered archives: the same rows with the delivered name, null when blank.
MAIL_DELIVERY_INTAKE_SQL = f"""
SELECT chave, cpfcnpj, CASE WHEN NOT {_blank('nome_razao_social')} THEN nome_razao_social END AS nome_razao_social,
       numero_contrato, parcela, vencimento, valor, tipo_parcela, route
FROM ({MAIL_INTAKE_SQL})
"""

# Client run: the first failed check of each line, and whether the ledger holds those that pass.
CONFIGURED_CLIENT_RUN_SQL = f"""
WITH l AS (
  SELECT line_no,
         CASE WHEN NOT {_blank('numero_contrato')} AND NOT {_blank('parcela')}
              THEN {_strip('numero_contrato')} || '-' || {_strip('parcela')} END AS chave,
         CASE WHEN {_blank('cpfcnpj_cliente')} OR {_blank('numero_contrato')} OR {_blank('parcela')} THEN 'required'
              WHEN coalesce(upper({_strip('status_titulo')}), '') NOT IN ('ABERTO', 'EM ABERTO') THEN 'status'
              WHEN {_date('vencimento', False)} NOT BETWEEN DATE '1900-01-01' AND DATE '2026-11-30' THEN 'due_date'
              WHEN {_digits('cpfcnpj_cliente')} IN (SELECT {_digits('documento')} FROM blocked_debtors
                                                    WHERE {_digits('documento')} <> '') THEN 'blocklist' END AS falha
  FROM mail_feed)
SELECT *, CASE WHEN falha IS NOT NULL THEN 'rejeitado'
               WHEN chave IN (SELECT {_strip('parcela')} FROM ledger_moves
                              WHERE upper({_strip('credor')}) = '{MAIL_CREDITOR}' AND status_mov IN (0, 1)
                                AND upper({_strip('origem')}) IN ('C', 'I') AND parcela IS NOT NULL) THEN 'existente'
               ELSE 'novo' END AS destino
FROM l
"""

# Mail settlement: paid creditor items still open in the valid ledger.
MAIL_SETTLEMENT_SQL = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
blk AS (SELECT DISTINCT {_digits('documento')} AS id FROM blocked_debtors WHERE length({_digits('documento')}) > 0),
lo AS (SELECT chave FROM ({MAIL_TREAT_LEDGER_SQL})
       WHERE outcome = 'valid' AND upper({_strip('status_titulo')}) IN ('ABERTO', 'EM ABERTO')),
f AS (SELECT line_no, {_strip('nome_razao_social')} AS nome, {_date('data_baixa', False)} AS data_pagamento,
             {_money('valor_recebido')} AS valor_recebido,
             CASE WHEN upper({_strip('tipo_fluxo')}) = 'JUDICIAL' THEN 'judicial' ELSE 'extrajudicial' END AS route
      FROM mail_feed)
SELECT c.chave, c.cpfcnpj, f.nome AS nome_razao_social, c.valor, c.vencimento, '2' AS status_acordo,
       f.data_pagamento, f.valor_recebido, f.route
FROM c JOIN f USING (line_no)
WHERE c.status_titulo = 'BAIXADO' AND c.tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')
  AND c.cpfcnpj NOT IN (SELECT id FROM blk) AND c.chave IN (SELECT chave FROM lo)
"""

# Rows per rejection reason of the mail creditor quarantine.
REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS rows FROM (
  SELECT unnest(reasons) AS reason FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'invalid')
GROUP BY reason
"""

# Format verdict of the built mail key of every snapshot line.
KEY_FORMAT_CHECK_SQL = f"""
WITH k AS (SELECT line_no, CASE WHEN numero_contrato IS NULL OR parcela IS NULL THEN NULL
                                ELSE {_strip('numero_contrato')} || '-' || {_strip('parcela')} END AS chave
           FROM mail_feed)
SELECT line_no, chave,
       CASE WHEN chave IS NULL OR {_strip('chave')} = '' THEN 'CHAVE_VAZIA'
            WHEN NOT {_mail_key_ok('chave')} THEN 'CHAVE_FORMATO_INVALIDO' END AS motivo
FROM k
"""

# Person or company mask of every ledger tax id.
TAX_ID_MASK_SQL = f"""
WITH d AS (SELECT movimentacoes_id, cpfcnpj_cliente AS raw, {_digits('cpfcnpj_cliente')} AS digitos FROM ledger_moves)
SELECT movimentacoes_id, digitos,
       CASE WHEN length(digitos) = 11 THEN substr(digitos, 1, 3) || '.' || substr(digitos, 4, 3) || '.' ||
                                            substr(digitos, 7, 3) || '-' || substr(digitos, 10, 2)
            WHEN length(digitos) = 14 THEN substr(digitos, 1, 2) || '.' || substr(digitos, 3, 3) || '.' ||
                                            substr(digitos, 6, 3) || '/' || substr(digitos, 9, 4) || '-' ||
                                            substr(digitos, 13, 2)
            ELSE regexp_replace(raw, '{_WS}', '', 'g') END AS mascara,
       CASE WHEN length(digitos) = 11 THEN 'CPF' WHEN length(digitos) = 14 THEN 'CNPJ' ELSE 'OUTRO' END AS tipo
FROM d
"""

# Tax ids in litigation from the group's lawsuits and from the judicial campaign.
JUDICIAL_EXTRACT_SQL = f"""
SELECT DISTINCT cpfcnpj, origem FROM (
  SELECT {_digits('cpf_cnpj')} AS cpfcnpj, 'processo' AS origem FROM judicial_cases
  WHERE upper({_strip('grupo')}) = 'IMOBILIARIO' AND numero_processo IS NOT NULL
    AND {_strip('numero_processo')} <> '' AND lower({_strip('numero_processo')}) <> 'none'
  UNION ALL
  SELECT {_digits('cpfcnpj_cliente')}, 'campanha' FROM ledger_moves WHERE campanha_id = 42)
WHERE length(cpfcnpj) > 0
"""

# erp debtors with an open agreement movement.
OPEN_AGREEMENTS_SQL = f"""
SELECT {_digits('cpfcnpj_cliente')} AS cpfcnpj, count(*) AS movements FROM ledger_moves
WHERE upper({_strip('credor')}) = 'HORIZONTE SERRA OBRAS LTDA' AND status_mov = 0
  AND starts_with({_strip('numero_documento')}, 'AC') AND length({_digits('cpfcnpj_cliente')}) > 0
GROUP BY 1
"""

# Emptiness and key surplus of the snapshot and the ledger.
TABLE_INTEGRITY_SQL = f"""
SELECT 'mail_feed' AS tabela, count(*) AS rows, count(DISTINCT k) AS distinct_keys,
       count(k) - count(DISTINCT k) AS surplus, count(*) = 0 AS empty
FROM (SELECT CASE WHEN numero_contrato IS NULL OR parcela IS NULL THEN NULL
                  ELSE {_strip('numero_contrato')} || '-' || {_strip('parcela')} END AS k FROM mail_feed)
UNION ALL
SELECT 'ledger_moves', count(*), count(DISTINCT k), count(k) - count(DISTINCT k), count(*) = 0
FROM (SELECT {_strip('parcela')} AS k FROM ledger_moves)
"""

# erp receipts with a settled agency fee, keyed to ledger items.
ERP_PREPARE_RECEIPTS_SQL = f"""
SELECT CASE WHEN {_blank('id_parcela')} THEN NULL ELSE {_strip('num_venda')} || '-' || {_strip('id_parcela')} END AS chave,
       {_money('honorario_baixado')} AS honorario, {_date('data_recebimento', False)} AS data_recebimento,
       {_money('valor_recebido')} AS valor_recebido
FROM erp_receipts WHERE coalesce({_money('honorario_baixado')}, 0) <> 0
"""

# Notary fee rows keyed by protocol with the total paid.
NOTARY_PREPARE_FEES_SQL = f"""
SELECT regexp_replace(protocolo, '[^\\pL\\pN_]', '', 'g') AS protocolo, {_fees('custas_pago')} AS custas,
       {_fees('cancelamento_pago')} AS cancelamento,
       ({_fees('custas_pago')} + {_fees('cancelamento_pago')})::DECIMAL(18,2) AS total_pago,
       {_date('data_pagamento', False)} AS data_pagamento
FROM notary_fees
"""

# One judicial registry row per tax id, the earlier source winning.
JUDICIAL_REGISTRY_MERGE_SQL = f"""
WITH r AS (SELECT {_digits('cpf_cnpj')} AS cpfcnpj, fonte, origem, numero_processo,
                  CASE fonte WHEN 'processos' THEN 1 WHEN 'campanha_judicial' THEN 2
                             WHEN 'planilha_juridico' THEN 3 ELSE 4 END AS rk
           FROM judicial_cases WHERE length({_digits('cpf_cnpj')}) > 0),
w AS (SELECT *, row_number() OVER (PARTITION BY cpfcnpj ORDER BY rk, numero_processo NULLS LAST,
                                   origem NULLS LAST, fonte) AS rn,
             count(DISTINCT fonte) OVER (PARTITION BY cpfcnpj) AS sources FROM r)
SELECT cpfcnpj, fonte, origem, numero_processo, sources FROM w WHERE rn = 1
"""

# Distinct do-not-collect tax ids of the block-list table.
BLOCKLIST_MERGE_SQL = f"""
SELECT {_digits('documento')} AS cpfcnpj, true AS in_table, min(incluido_em) AS first_included
FROM blocked_debtors WHERE length({_digits('documento')}) > 0 GROUP BY 1
"""

# Due date of every ledger row, parsed and printed day-first.
DATE_PARSE_FORMAT_SQL = f"""
SELECT movimentacoes_id, {_date('vencimento')} AS data,
       coalesce(strftime({_date('vencimento')}, '%d/%m/%Y'), '') AS texto
FROM ledger_moves
"""

# Row-level 90-day due-date window of the ledger, missing dates included.
AGING_WINDOW_SQL = f"""
SELECT movimentacoes_id, (DATE '2026-11-30' - {_date('vencimento')})::INTEGER AS age,
       CASE WHEN {_date('vencimento')} IS NULL THEN true
            ELSE (DATE '2026-11-30' - {_date('vencimento')}) >= 90 END AS passa
FROM ledger_moves
"""

# Lenient amount of every snapshot line and its export text.
MONEY_FORMAT_SQL = f"""
SELECT line_no, {_money('valor')} AS amount, coalesce(replace(CAST({_money('valor')} AS VARCHAR), '.', ','), '') AS texto
FROM mail_feed
"""

# Latest-settled ledger row per item key.
KEEP_LATEST_SETTLEMENT_SQL = f"""
WITH k AS (SELECT {_strip('parcela')} AS chave, movimentacoes_id, {_date('data_baixa', False)} AS data_baixa
           FROM ledger_moves WHERE NOT {_blank('parcela')}),
w AS (SELECT *, row_number() OVER (PARTITION BY chave ORDER BY data_baixa DESC NULLS LAST, movimentacoes_id DESC) AS rn,
             count(*) OVER (PARTITION BY chave) AS copies FROM k)
SELECT chave, movimentacoes_id, data_baixa, copies FROM w WHERE rn = 1
"""

# Snapshot attachments with their size and whether they look truncated.
SNAPSHOT_SIZE_CHECK_SQL = """
SELECT message_id, anexo, anexo_bytes / 1048576.0 AS size_mb,
       coalesce(anexo_bytes < 1048576, true) AS truncated
FROM inbox_messages WHERE lower(anexo) LIKE '%.zip' OR lower(anexo) LIKE '%.csv'
"""

# Campaign route of every ledger row by label substrings, first rule winning.
CAMPAIGN_ROUTING_SQL = f"""
WITH l AS (SELECT m.movimentacoes_id, upper(strip_accents(c.nome)) AS label
           FROM ledger_moves m LEFT JOIN campaigns c USING (campanha_id))
SELECT movimentacoes_id,
       CASE WHEN contains(label, 'JURIDICO') OR contains(label, 'JUDICIAL') THEN 'juridico'
            WHEN contains(label, 'PROTESTO') THEN 'protesto' WHEN contains(label, 'VIVENDA') THEN 'vivenda'
            WHEN contains(label, 'HORIZONTE') THEN 'horizonte' ELSE 'outros' END AS route
FROM l
"""

BY_QUERY = {
    "mail_treat_creditor": MAIL_TREAT_CREDITOR_SQL,
    "mail_treat_ledger": MAIL_TREAT_LEDGER_SQL,
    "mail_intake": MAIL_INTAKE_SQL,
    "configured_client_run": CONFIGURED_CLIENT_RUN_SQL,
    "mail_settlement": MAIL_SETTLEMENT_SQL,
    "reason_counts": REASON_COUNTS_SQL,
    "key_format_check": KEY_FORMAT_CHECK_SQL,
    "tax_id_mask": TAX_ID_MASK_SQL,
    "judicial_extract": JUDICIAL_EXTRACT_SQL,
    "open_agreements": OPEN_AGREEMENTS_SQL,
    "table_integrity": TABLE_INTEGRITY_SQL,
    "erp_prepare_receipts": ERP_PREPARE_RECEIPTS_SQL,
    "notary_prepare_fees": NOTARY_PREPARE_FEES_SQL,
    "judicial_registry_merge": JUDICIAL_REGISTRY_MERGE_SQL,
    "blocklist_merge": BLOCKLIST_MERGE_SQL,
    "date_parse_format": DATE_PARSE_FORMAT_SQL,
    "aging_window": AGING_WINDOW_SQL,
    "money_format": MONEY_FORMAT_SQL,
    "keep_latest_settlement": KEEP_LATEST_SETTLEMENT_SQL,
    "snapshot_size_check": SNAPSHOT_SIZE_CHECK_SQL,
    "campaign_routing": CAMPAIGN_ROUTING_SQL,
}


def _phone(x: str) -> str:
    d = f"coalesce({_digits(x)}, '')"
    nc = f"(CASE WHEN length({d}) > 11 AND starts_with({d}, '55') THEN substr({d}, 3) ELSE {d} END)"
    return f"regexp_replace({nc}, '^0', '')"


# Cleaned phone of every snapshot line and phone column, with its validity.
PHONE_CLEAN_SQL = f"""
SELECT line_no, coluna, numero, length(numero) IN (10, 11) AS valido FROM (
  SELECT line_no, 'tel_residencial' AS coluna, {_phone('tel_residencial')} AS numero FROM mail_feed
  UNION ALL SELECT line_no, 'tel_comercial', {_phone('tel_comercial')} FROM mail_feed
  UNION ALL SELECT line_no, 'tel_celular', {_phone('tel_celular')} FROM mail_feed)
"""

# Digits-only phones of every snapshot line and the first non-empty one.
PRIMARY_PHONE_SQL = f"""
SELECT line_no, {_digits('tel_residencial')} AS tel_residencial, {_digits('tel_comercial')} AS tel_comercial,
       {_digits('tel_celular')} AS tel_celular,
       coalesce(nullif({_digits('tel_residencial')}, ''), nullif({_digits('tel_comercial')}, ''),
                nullif({_digits('tel_celular')}, '')) AS telefone_principal
FROM mail_feed
"""

# Judicial or extrajudicial route of every snapshot line by the judicial list (11 or 14 digits).
JUDICIAL_ROUTING_SQL = f"""
WITH k AS (SELECT DISTINCT {_digits('cpf_cnpj')} AS id FROM judicial_cases
           WHERE length({_digits('cpf_cnpj')}) IN (11, 14))
SELECT line_no, {_digits('cpfcnpj_cliente')} AS cpfcnpj,
       CASE WHEN length({_digits('cpfcnpj_cliente')}) > 0 AND {_digits('cpfcnpj_cliente')} IN (SELECT id FROM k)
            THEN 'judicial' ELSE 'extrajudicial' END AS route
FROM mail_feed
"""

# Ledger rows whose accent-free campaign label holds HORIZONTE SERRA and not JURIDICO.
CAMPAIGN_FILTER_SQL = """
SELECT m.movimentacoes_id, m.campanha_id FROM ledger_moves m JOIN campaigns c USING (campanha_id)
WHERE contains(upper(strip_accents(trim(c.nome))), 'HORIZONTE SERRA')
  AND NOT contains(upper(strip_accents(trim(c.nome))), 'JURIDICO')
"""

# One route per campaign for the first 100 campaigns by first movement.
CAMPAIGN_SPLIT_DISTINCT_SQL = """
WITH f AS (SELECT campanha_id, min(movimentacoes_id) AS first_id FROM ledger_moves GROUP BY campanha_id),
r AS (SELECT campanha_id FROM f ORDER BY first_id, campanha_id LIMIT 100)
SELECT m.movimentacoes_id, CASE WHEN r.campanha_id IS NOT NULL THEN 'camp_' || CAST(m.campanha_id AS VARCHAR) END AS route
FROM ledger_moves m LEFT JOIN r USING (campanha_id)
"""

# Registration-date plausibility of every ledger row.
DATE_RANGE_CHECK_SQL = f"""
SELECT movimentacoes_id, {_date('data_cadastro', False)} AS data,
       CASE WHEN {_date('data_cadastro', False)} IS NULL THEN NULL
            WHEN year({_date('data_cadastro', False)}) NOT BETWEEN 1900 AND 2100 THEN 'DATA_FORA_DO_INTERVALO' END AS motivo
FROM ledger_moves
"""

# Delivery date written in each message subject.
SUBJECT_DATES_SQL = r"""
SELECT message_id, CASE
  WHEN regexp_matches(assunto, '(?i)do dia \d{1,2}/\d{1,2}/\d{4}')
    THEN try_strptime(regexp_extract(assunto, '(?i)do dia (\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE
  WHEN regexp_matches(assunto, '\d{1,2}-\d{1,2}-\d{4}')
    THEN try_strptime(regexp_extract(assunto, '(\d{1,2}-\d{1,2}-\d{4})', 1), '%d-%m-%Y')::DATE END AS data_assunto
FROM inbox_messages
"""

# Text columns of the erp receipts with blank spellings as null.
BLANK_NORMALIZE_SQL = ", ".join(
    f"CASE WHEN {_blank(c)} THEN NULL ELSE {_strip(c)} END AS {c}"
    for c in ("num_venda", "id_parcela", "honorario_baixado", "data_recebimento", "valor_recebido"))
BLANK_NORMALIZE_SQL = f"SELECT {BLANK_NORMALIZE_SQL} FROM erp_receipts"

# Distinct keys of the snapshot and the mail ledger, and on which side they are.
KEY_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT {_strip('numero_contrato')} || '-' || {_strip('parcela')} AS k FROM mail_feed
           WHERE numero_contrato IS NOT NULL AND parcela IS NOT NULL),
b AS (SELECT DISTINCT {_strip('parcela')} AS k FROM ledger_moves
      WHERE upper({_strip('credor')}) = '{MAIL_CREDITOR}' AND parcela IS NOT NULL AND {_strip('parcela')} <> '')
SELECT coalesce(a.k, b.k) AS chave,
       CASE WHEN a.k IS NOT NULL AND b.k IS NOT NULL THEN 'both' WHEN a.k IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS lado
FROM a FULL OUTER JOIN b ON a.k = b.k
"""

# Campaign of the first ledger row holding each snapshot line's key.
LOOKUP_FIRST_SQL = f"""
WITH l AS (SELECT {_strip('parcela')} AS k, campanha_id,
                  row_number() OVER (PARTITION BY {_strip('parcela')} ORDER BY movimentacoes_id) AS rn
           FROM ledger_moves WHERE NOT {_blank('parcela')}),
f AS (SELECT l.k, l.campanha_id, c.nome AS campanha FROM l LEFT JOIN campaigns c USING (campanha_id) WHERE rn = 1),
m AS (SELECT line_no, CASE WHEN numero_contrato IS NULL OR parcela IS NULL THEN NULL
                           ELSE {_strip('numero_contrato')} || '-' || {_strip('parcela')} END AS chave FROM mail_feed)
SELECT m.line_no, m.chave, f.campanha_id, f.campanha, f.k IS NOT NULL AS matched FROM m LEFT JOIN f ON m.chave = f.k
"""

# Snapshot lines of debtors whose largest age reaches 90 days.
AGED_DEBTORS_SQL = f"""
WITH d AS (SELECT line_no, {_digits('cpfcnpj_cliente')} AS debtor, {_date('vencimento')} AS v FROM mail_feed),
r AS (SELECT line_no, debtor, (DATE '2026-11-30' - v)::INTEGER AS age FROM d
      WHERE v IS NOT NULL AND debtor IS NOT NULL AND length(debtor) > 0),
m AS (SELECT debtor, max(age) AS max_age FROM r GROUP BY debtor HAVING max(age) >= 90)
SELECT r.line_no, r.debtor, r.age, m.max_age FROM r JOIN m USING (debtor)
"""

# Debtors dropped by the aging rule or with an unreadable due date.
REMOVED_DEBTORS_SQL = f"""
WITH d AS (SELECT {_digits('cpfcnpj_cliente')} AS debtor, {_date('vencimento')} AS v FROM mail_feed),
g AS (SELECT debtor, max((DATE '2026-11-30' - v)::INTEGER) AS max_age, count(*) FILTER (WHERE v IS NULL) AS bad_dates
      FROM d WHERE debtor IS NOT NULL AND length(debtor) > 0 GROUP BY debtor)
SELECT debtor, max_age, bad_dates, coalesce(max_age < 90, true) AS removed FROM g
WHERE coalesce(max_age < 90, true) OR bad_dates > 0
"""

# Receipt keys that would repeat settlement rows.
RECEIPT_FANOUT_SQL = f"""
SELECT chave, count(*) AS receipts, count(DISTINCT (data_recebimento, valor_recebido)) AS distinct_receipts,
       sum(valor_recebido)::DECIMAL(18,2) AS total_recebido
FROM ({ERP_PREPARE_RECEIPTS_SQL}) WHERE chave IS NOT NULL GROUP BY chave HAVING count(*) >= 2
"""

# Mail ledger extract with campaign labels.
LEDGER_EXTRACT_SQL = f"""
SELECT m.movimentacoes_id, m.campanha_id, c.nome AS campanha, m.cpfcnpj_cliente, m.parcela, m.vencimento, m.valor,
       m.status_titulo
FROM ledger_moves m LEFT JOIN campaigns c USING (campanha_id)
WHERE upper({_strip('m.credor')}) = '{MAIL_CREDITOR}' AND m.status_mov IN (0, 1)
  AND upper({_strip('m.origem')}) IN ('C', 'I')
"""

# Every snapshot amount in the four money dialects.
MONEY_DIALECTS_SQL = f"""
WITH b AS (SELECT line_no, valor, regexp_replace(replace(valor, 'R$', ''), '{_WS}', '', 'g') AS t FROM mail_feed)
SELECT line_no, {_money('valor')} AS lenient,
       round(TRY_CAST(CASE WHEN contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.')
                           WHEN length(t) - length(replace(t, '.', '')) >= 2 THEN NULL ELSE t END
                      AS DECIMAL(38,12)), 2)::DECIMAL(18,2) AS strict,
       CASE WHEN valor IS NULL THEN NULL ELSE coalesce(
         round(TRY_CAST(CASE WHEN contains(regexp_replace(t, '[^0-9,.\\-]', '', 'g'), ',')
                             THEN replace(replace(regexp_replace(t, '[^0-9,.\\-]', '', 'g'), '.', ''), ',', '.')
                             WHEN length(regexp_replace(t, '[^0-9,.\\-]', '', 'g'))
                                  - length(replace(regexp_replace(t, '[^0-9,.\\-]', '', 'g'), '.', '')) >= 2 THEN '0'
                             ELSE regexp_replace(t, '[^0-9,.\\-]', '', 'g') END AS DECIMAL(38,12)), 2)::DECIMAL(18,2),
         0::DECIMAL(18,2)) END AS zero,
       {_fees('valor')} AS fees
FROM b
"""

# Every snapshot line whose key repeats among lines without reasons.
MAIL_DUPLICATE_REPORT_SQL = f"""
WITH c AS (SELECT line_no, chave FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE len(reasons) = 0),
g AS (SELECT chave, count(*) AS dup_count, min(line_no) AS first_line FROM c GROUP BY chave HAVING count(*) >= 2)
SELECT c.line_no, c.chave, g.dup_count, g.first_line, c.line_no = g.first_line AS kept FROM c JOIN g USING (chave)
"""

# First mail intake keys found in the valid ledger, and how many more there are.
OFFENDER_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT chave FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'
           AND chave IN (SELECT chave FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid'))
SELECT (SELECT count(*) FROM o) AS total,
       coalesce((SELECT string_agg(chave, ', ' ORDER BY chave) FROM (SELECT chave FROM o ORDER BY chave LIMIT 5)), '')
         AS primeiros,
       greatest((SELECT count(*) FROM o) - 5, 0) AS mais
"""

BY_QUERY.update({
    "phone_clean": PHONE_CLEAN_SQL,
    "primary_phone": PRIMARY_PHONE_SQL,
    "judicial_routing": JUDICIAL_ROUTING_SQL,
    "campaign_filter": CAMPAIGN_FILTER_SQL,
    "campaign_split_distinct": CAMPAIGN_SPLIT_DISTINCT_SQL,
    "date_range_check": DATE_RANGE_CHECK_SQL,
    "subject_dates": SUBJECT_DATES_SQL,
    "blank_normalize": BLANK_NORMALIZE_SQL,
    "key_diff": KEY_DIFF_SQL,
    "lookup_first": LOOKUP_FIRST_SQL,
    "aged_debtors": AGED_DEBTORS_SQL,
    "removed_debtors": REMOVED_DEBTORS_SQL,
    "receipt_fanout": RECEIPT_FANOUT_SQL,
    "ledger_extract": LEDGER_EXTRACT_SQL,
    "money_dialects": MONEY_DIALECTS_SQL,
    "mail_duplicate_report": MAIL_DUPLICATE_REPORT_SQL,
    "offender_summary": OFFENDER_SUMMARY_SQL,
})


_ERP_FIELDS = ("CLIENTE", "CPF", "NUM_VENDA", "ID_PARCELA", "PARCELA", "VENCIMENTO", "VALOR_ORIGINAL",
               "VALOR_ATUALIZADO", "TIPO_PAGTO", "NOME_EMPREENDIMENTO", "CNPJ_EMPREENDIMENTO", "DSC_SIT_VENDA",
               "TELEFONE", "EMAIL")
ERP_CREDITOR = "HORIZONTE SERRA OBRAS LTDA"

# One text row per creditor record of the landed erp responses.
ERP_FLATTEN_PAGES_SQL = f"""
WITH p AS (SELECT page_id, body, CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS jt FROM erp_pages),
arr AS (SELECT page_id, unnest(range(json_array_length(body::JSON)::BIGINT)) AS pos, body FROM p WHERE jt = 'ARRAY'),
el AS (SELECT page_id, pos, json_extract(body::JSON, '$[' || pos || ']') AS e FROM arr
       UNION ALL
       SELECT page_id, 0, body::JSON FROM p WHERE jt = 'OBJECT' AND json_exists(body::JSON, '$.NUM_VENDA'))
SELECT page_id, pos::INTEGER AS pos,
       {", ".join(f"json_extract_string(e, '$.{f}') AS {f.lower()}" for f in _ERP_FIELDS)}
FROM el WHERE json_type(e) = 'OBJECT'
"""

# Keyed erp creditor records with reasons.
ERP_TREAT_CREDITOR_SQL = f"""
WITH f AS ({ERP_FLATTEN_PAGES_SQL}),
b AS (SELECT page_id, pos,
             CASE WHEN {_blank('num_venda')} OR {_blank('id_parcela')} THEN NULL
                  ELSE {_strip('num_venda')} || '-' || {_strip('id_parcela')} END AS chave,
             {_strip('cpf')} AS cpfcnpj, upper({_strip('dsc_sit_venda')}) AS status_titulo,
             {_strip('tipo_pagto')} AS tipo_pagto,
             CASE WHEN regexp_full_match(substr(vencimento, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN try_strptime(substr(vencimento, 1, 10), '%Y-%m-%d')::DATE END AS vencimento,
             {_money('valor_original')} AS valor,
             list_filter([CASE WHEN {_blank('num_venda')} OR {_blank('id_parcela')} THEN 'CHAVE_VAZIA' END,
                          CASE WHEN {_blank('cpf')} THEN 'CPFCNPJ_VAZIO' END], lambda x: x IS NOT NULL) AS r0
      FROM f),
d AS (SELECT chave, count(*) AS n FROM b WHERE len(r0) = 0 GROUP BY chave)
SELECT b.page_id, b.pos, b.chave, b.cpfcnpj, b.status_titulo, b.tipo_pagto, b.vencimento, b.valor,
       CASE WHEN len(b.r0) > 0 OR d.n >= 2 THEN 'invalid' ELSE 'valid' END AS outcome,
       CASE WHEN len(b.r0) = 0 AND d.n >= 2 THEN ['CHAVE_DUPLICADA'] ELSE b.r0 END AS reasons
FROM b LEFT JOIN d ON b.chave = d.chave AND len(b.r0) = 0
"""

# erp ledger extract with the strict numeric key and required fields.
ERP_TREAT_LEDGER_SQL = f"""
WITH b AS (
  SELECT movimentacoes_id, {_strip('parcela')} AS chave, upper({_strip('status_titulo')}) AS status_titulo, campanha_id,
         list_filter([
           CASE WHEN {_blank('parcela')} THEN 'CHAVE_VAZIA'
                WHEN NOT coalesce(regexp_full_match({_strip('parcela')}, '[0-9]{{3,}}-[0-9]{{2,}}'), false)
                THEN 'CHAVE_FORMATO_INVALIDO' END,
           CASE WHEN {_blank('cpfcnpj_cliente')} THEN 'VAZIO_CPFCNPJ_CLIENTE' END,
           CASE WHEN {_blank('numero_contrato')} THEN 'VAZIO_NUMERO_CONTRATO' END,
           CASE WHEN {_blank('parcela')} THEN 'VAZIO_PARCELA' END,
           CASE WHEN {_blank('vencimento')} THEN 'VAZIO_VENCIMENTO' END,
           CASE WHEN {_blank('valor')} THEN 'VAZIO_VALOR' END], lambda x: x IS NOT NULL) AS r0
  FROM ledger_moves
  WHERE upper({_strip('credor')}) = '{ERP_CREDITOR}' AND status_mov IN (0, 1) AND upper({_strip('origem')}) IN ('C', 'I')),
d AS (SELECT chave, count(*) AS n FROM b WHERE len(r0) = 0 GROUP BY chave)
SELECT b.movimentacoes_id, b.chave, b.status_titulo, b.campanha_id,
       CASE WHEN len(b.r0) > 0 OR d.n >= 2 THEN 'invalid' ELSE 'valid' END AS outcome,
       CASE WHEN len(b.r0) = 0 AND d.n >= 2 THEN ['CHAVE_DUPLICADA'] ELSE b.r0 END AS reasons
FROM b LEFT JOIN d ON b.chave = d.chave AND len(b.r0) = 0
"""

# erp creditor items the ledger lacks, minus excluded payment types, routed by the judicial list.
ERP_INTAKE_SQL = f"""
WITH c AS (SELECT * FROM ({ERP_TREAT_CREDITOR_SQL}) WHERE outcome = 'valid'
           AND coalesce(upper(tipo_pagto) NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO'), true)),
f AS ({ERP_FLATTEN_PAGES_SQL}),
l AS (SELECT chave FROM ({ERP_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' AND chave IS NOT NULL),
j AS (SELECT cpfcnpj FROM ({JUDICIAL_EXTRACT_SQL}))
SELECT c.chave, c.cpfcnpj, {_strip('f.cliente')} AS nome, {_strip('f.num_venda')} AS numero_contrato,
       {_strip('f.parcela')} AS observacao_parcela, c.vencimento, c.valor, c.tipo_pagto,
       CASE WHEN length({_digits('c.cpfcnpj')}) > 0 AND {_digits('c.cpfcnpj')} IN (SELECT cpfcnpj FROM j)
            THEN 'judicial' ELSE 'extrajudicial' END AS route
FROM c JOIN f USING (page_id, pos)
WHERE c.chave NOT IN (SELECT chave FROM l)
"""

_ERP_LEDGER_VALID = f"""
SELECT t.*, m.cpfcnpj_cliente, m.valor AS valor_raw, m.vencimento AS vencimento_raw
FROM ({ERP_TREAT_LEDGER_SQL}) t JOIN ledger_moves m USING (movimentacoes_id) WHERE t.outcome = 'valid'
"""

# Open settlement-campaign erp items the creditor no longer lists, minus agreements, with receipts.
ERP_SETTLEMENT_SQL = f"""
WITH l AS (SELECT * FROM ({_ERP_LEDGER_VALID}) WHERE campanha_id = 41 AND status_titulo = 'ABERTO'),
c AS (SELECT chave FROM ({ERP_TREAT_CREDITOR_SQL}) WHERE chave IS NOT NULL),
a AS (SELECT cpfcnpj FROM ({OPEN_AGREEMENTS_SQL})),
r AS (SELECT * FROM ({ERP_PREPARE_RECEIPTS_SQL}) WHERE chave IS NOT NULL),
rest AS (SELECT * FROM l WHERE chave NOT IN (SELECT chave FROM c)
         AND {_digits('cpfcnpj_cliente')} NOT IN (SELECT cpfcnpj FROM a))
SELECT rest.movimentacoes_id, rest.chave, {_digits('rest.cpfcnpj_cliente')} AS cpfcnpj, {_money('rest.valor_raw')} AS valor,
       '2' AS status_acordo, r.data_recebimento, r.valor_recebido,
       r.data_recebimento IS NOT NULL AND r.valor_recebido IS NOT NULL AS com_recebimento
FROM rest LEFT JOIN r ON rest.chave = r.chave
"""

# Open erp campaign items the creditor does not list as open and that have no receipt.
ERP_RETURNS_SQL = f"""
WITH l AS (SELECT v.* FROM ({_ERP_LEDGER_VALID}) v JOIN campaigns c USING (campanha_id)
           WHERE v.status_titulo IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER')
             AND contains(upper(strip_accents(c.nome)), 'HORIZONTE SERRA')),
c AS (SELECT chave FROM ({ERP_TREAT_CREDITOR_SQL}) WHERE outcome = 'valid' AND chave IS NOT NULL
      AND status_titulo IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER')),
r AS (SELECT chave FROM ({ERP_PREPARE_RECEIPTS_SQL}) WHERE chave IS NOT NULL),
j AS (SELECT cpfcnpj FROM ({JUDICIAL_EXTRACT_SQL}) WHERE length(cpfcnpj) IN (11, 14))
SELECT movimentacoes_id, chave, {_digits('cpfcnpj_cliente')} AS cpfcnpj, {_date('vencimento_raw')} AS vencimento,
       {_money('valor_raw')} AS valor, '98' AS status, DATE '2026-11-30' AS data_devolucao,
       CASE WHEN {_digits('cpfcnpj_cliente')} IN (SELECT cpfcnpj FROM j) THEN 'judicial' ELSE 'extrajudicial' END AS route
FROM l WHERE chave NOT IN (SELECT chave FROM c) AND chave NOT IN (SELECT chave FROM r)
"""

# erp records whose due date lies between 2017-01-01 and as_of minus six days.
ERP_DUE_WINDOW_SQL = f"""
SELECT page_id, pos, d AS vencimento FROM (
  SELECT page_id, pos, CASE WHEN regexp_full_match(substr(vencimento, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                            THEN try_strptime(substr(vencimento, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM ({ERP_FLATTEN_PAGES_SQL}))
WHERE d BETWEEN DATE '2017-01-01' AND DATE '2026-11-30' - INTERVAL 6 DAY
"""

NOTARY_CREDITOR = "2 OFICIO DE PROTESTO DE LAGOA CLARA"

# Notary ledger extract with every key and due-date reason.
NOTARY_TREAT_LEDGER_SQL = f"""
WITH b AS (
  SELECT movimentacoes_id, {_strip('parcela')} AS chave, vencimento AS vencimento_raw, {_strip('vencimento')} AS v,
         status_titulo, campanha_id, {_blank('parcela')} AS kb, {_blank('vencimento')} AS vb
  FROM ledger_moves
  WHERE upper({_strip('credor')}) = '{NOTARY_CREDITOR}' AND status_mov IN (0, 1) AND upper({_strip('origem')}) IN ('C', 'I')),
p AS (SELECT *, CASE WHEN regexp_full_match(v, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?)?')
                     THEN try_strptime(regexp_extract(v, '^[^ T]+'), '%d/%m/%Y')::DATE
                     WHEN regexp_full_match(v, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?)?')
                     THEN try_strptime(substr(v, 1, 10), '%Y-%m-%d')::DATE END AS d FROM b),
r AS (SELECT *, list_filter([
        CASE WHEN kb THEN 'CHAVE_VAZIA' END,
        CASE WHEN contains(chave, ',') THEN 'CHAVE_COM_VIRGULA' END,
        CASE WHEN regexp_matches(chave, '^\\d{{1,2}}/') THEN 'CHAVE_FORMATO_DATA' END,
        CASE WHEN contains(chave, '-') THEN 'CHAVE_COM_HIFEN' END,
        CASE WHEN regexp_full_match(chave, '\\d') THEN 'CHAVE_UM_DIGITO' END,
        CASE WHEN vb THEN 'VENCIMENTO_VAZIO' END,
        CASE WHEN NOT vb AND d IS NULL THEN 'VENCIMENTO_FORMATO' END,
        CASE WHEN NOT vb AND d IS NOT NULL AND year(d) < 1900 THEN 'VENCIMENTO_ANO' END], lambda x: x IS NOT NULL) AS reasons
      FROM p)
SELECT movimentacoes_id, chave, vencimento_raw, d AS vencimento, status_titulo,
       campanha_id, CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'invalid' END AS outcome, reasons
FROM r
"""

# Open mail ledger items in neither the eligible creditor rows nor the settlement.
MAIL_RETURNS_SQL = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
st AS (SELECT * FROM c WHERE status_titulo = 'EM ABERTO' AND tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
aged AS (SELECT cpfcnpj FROM st GROUP BY cpfcnpj HAVING max(DATE '2026-11-30' - vencimento) >= 90),
blk AS (SELECT DISTINCT {_digits('documento')} AS id FROM blocked_debtors WHERE length({_digits('documento')}) > 0),
e AS (SELECT chave FROM st WHERE cpfcnpj IN (SELECT cpfcnpj FROM aged) AND cpfcnpj NOT IN (SELECT id FROM blk)),
s AS (SELECT chave FROM ({MAIL_SETTLEMENT_SQL})),
l AS (SELECT t.movimentacoes_id, t.chave, t.vencimento, m.cpfcnpj_cliente, m.nome_razao_social, m.valor, m.tipo_parcela
      FROM ({MAIL_TREAT_LEDGER_SQL}) t JOIN ledger_moves m USING (movimentacoes_id)
      WHERE t.outcome = 'valid' AND upper({_strip('t.status_titulo')}) IN ('ABERTO', 'EM ABERTO')),
jud AS (SELECT DISTINCT {_digits('cpf_cnpj')} AS id FROM judicial_cases WHERE length({_digits('cpf_cnpj')}) IN (11, 14)),
dt AS (SELECT coalesce((SELECT {_date('data_base', False)} FROM mail_feed WHERE {_date('data_base', False)} IS NOT NULL
                        ORDER BY line_no LIMIT 1), DATE '2026-11-30') AS d)
SELECT l.chave, {_digits('l.cpfcnpj_cliente')} AS cpfcnpj, {_strip('l.nome_razao_social')} AS nome_razao_social,
       l.vencimento, {_money('l.valor')} AS valor, {_strip('l.tipo_parcela')} AS tipo_parcela,
       (SELECT d FROM dt) AS data_devolucao, '98' AS status,
       CASE WHEN {_digits('l.cpfcnpj_cliente')} IN (SELECT id FROM jud) THEN 'judicial' ELSE 'extrajudicial' END AS route
FROM l WHERE l.chave NOT IN (SELECT chave FROM e) AND l.chave NOT IN (SELECT chave FROM s)
"""

# Rows left after each eligibility step of the mail intake.
MAIL_INTAKE_FUNNEL_SQL = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
s2 AS (SELECT * FROM c WHERE status_titulo = 'EM ABERTO'),
s3 AS (SELECT * FROM s2 WHERE tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
aged AS (SELECT cpfcnpj FROM s3 GROUP BY cpfcnpj HAVING max(DATE '2026-11-30' - vencimento) >= 90),
s4 AS (SELECT * FROM s3 WHERE cpfcnpj IN (SELECT cpfcnpj FROM aged)),
s5 AS (SELECT * FROM s4 WHERE cpfcnpj NOT IN (SELECT DISTINCT {_digits('documento')} FROM blocked_debtors
                                              WHERE length({_digits('documento')}) > 0)),
s6 AS (SELECT * FROM s5 WHERE chave NOT IN (SELECT chave FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid'
                                            AND chave IS NOT NULL)),
n AS (SELECT 1 AS step, 'all' AS name, (SELECT count(*) FROM c) AS rows
      UNION ALL SELECT 2, 'status', (SELECT count(*) FROM s2) UNION ALL SELECT 3, 'type', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'aging', (SELECT count(*) FROM s4) UNION ALL SELECT 5, 'blocklist', (SELECT count(*) FROM s5)
      UNION ALL SELECT 6, 'not_in_ledger', (SELECT count(*) FROM s6))
SELECT step::INTEGER AS step, name, rows,
       CASE WHEN (SELECT count(*) FROM c) > 0 THEN rows / (SELECT count(*) FROM c) ELSE 0.0 END AS rate
FROM n
"""

# Mail items in both snapshot and ledger, on one side only, the match rate and one-sided amounts.
MATCH_RATE_IMPACT_SQL = f"""
WITH a AS (SELECT chave, valor FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
b AS (SELECT t.chave, {_money('m.valor')} AS valor FROM ({MAIL_TREAT_LEDGER_SQL}) t JOIN ledger_moves m
      USING (movimentacoes_id) WHERE t.outcome = 'valid'),
j AS (SELECT a.chave AS ka, b.chave AS kb, a.valor AS va, b.valor AS vb FROM a FULL OUTER JOIN b ON a.chave = b.chave)
SELECT count(*) FILTER (WHERE ka IS NOT NULL AND kb IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE kb IS NULL) AS only_creditor, count(*) FILTER (WHERE ka IS NULL) AS only_ledger,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE ka IS NOT NULL AND kb IS NOT NULL)) / count(*) ELSE 0.0 END
         AS match_rate,
       coalesce(sum(va) FILTER (WHERE kb IS NULL), 0)::DECIMAL(18,2) AS valor_only_creditor,
       coalesce(sum(vb) FILTER (WHERE ka IS NULL), 0)::DECIMAL(18,2) AS valor_only_ledger
FROM j
"""

# Null, duplicate and amount profile of the ledger per creditor.
LEDGER_PROFILE_SQL = f"""
WITH b AS (SELECT upper({_strip('credor')}) AS credor, {_strip('parcela')} AS k, {_blank('parcela')} AS bk,
                  {_money('valor')} AS v FROM ledger_moves),
d AS (SELECT credor, count(*) FILTER (WHERE n >= 2) AS dup_keys FROM
        (SELECT credor, k, count(*) AS n FROM b WHERE NOT bk GROUP BY credor, k) GROUP BY credor)
SELECT b.credor, count(*) AS rows, count(*) FILTER (WHERE bk) AS blank_keys, coalesce(max(d.dup_keys), 0) AS dup_keys,
       count(*) FILTER (WHERE v IS NULL) AS bad_amounts, min(v)::DECIMAL(18,2) AS min_valor,
       max(v)::DECIMAL(18,2) AS max_valor, avg(v)::DOUBLE AS mean_valor, quantile_cont(v::DOUBLE, 0.5) AS median_valor
FROM b LEFT JOIN d USING (credor) GROUP BY b.credor
"""

BY_QUERY.update({
    "erp_flatten_pages": ERP_FLATTEN_PAGES_SQL,
    "erp_treat_creditor": ERP_TREAT_CREDITOR_SQL,
    "erp_treat_ledger": ERP_TREAT_LEDGER_SQL,
    "erp_intake": ERP_INTAKE_SQL,
    "erp_settlement": ERP_SETTLEMENT_SQL,
    "erp_returns": ERP_RETURNS_SQL,
    "erp_due_window": ERP_DUE_WINDOW_SQL,
    "notary_treat_ledger": NOTARY_TREAT_LEDGER_SQL,
    "mail_returns": MAIL_RETURNS_SQL,
    "mail_intake_funnel": MAIL_INTAKE_FUNNEL_SQL,
    "match_rate_impact": MATCH_RATE_IMPACT_SQL,
    "ledger_profile": LEDGER_PROFILE_SQL,
})


# Phones and e-mails of every mail intake debtor, from all its snapshot lines.
MAIL_CONTACTS_SQL = f"""
WITH d AS (SELECT DISTINCT cpfcnpj FROM ({MAIL_INTAKE_SQL})),
src AS (SELECT line_no, {_digits('cpfcnpj_cliente')} AS cpfcnpj, nome_razao_social, tel_residencial, tel_comercial,
               tel_celular, email FROM mail_feed WHERE {_digits('cpfcnpj_cliente')} IN (SELECT cpfcnpj FROM d)),
c AS (SELECT cpfcnpj, line_no, 0 AS pos, 'TELEFONE' AS tipo, {_phone('tel_residencial')} AS contato FROM src
      UNION ALL SELECT cpfcnpj, line_no, 1, 'TELEFONE', {_phone('tel_comercial')} FROM src
      UNION ALL SELECT cpfcnpj, line_no, 2, 'TELEFONE', {_phone('tel_celular')} FROM src
      UNION ALL SELECT cpfcnpj, line_no, 3, 'EMAIL', {_strip('email')} FROM src),
k AS (SELECT *, CASE WHEN tipo = 'EMAIL' THEN lower(contato) ELSE contato END AS cmp FROM c
      WHERE contato IS NOT NULL AND ((tipo = 'TELEFONE' AND length(contato) IN (10, 11))
                                     OR (tipo = 'EMAIL' AND contains(contato, '@')))),
f AS (SELECT cpfcnpj, tipo, cmp, arg_min(contato, (line_no, pos)) AS contato, min((line_no, pos)) AS seen
      FROM k GROUP BY cpfcnpj, tipo, cmp),
p AS (SELECT cpfcnpj, min(seen) AS first_phone FROM f WHERE tipo = 'TELEFONE' GROUP BY cpfcnpj),
n AS (SELECT cpfcnpj, arg_min({_strip('nome_razao_social')}, line_no) AS nome FROM src
      WHERE NOT {_blank('nome_razao_social')} GROUP BY cpfcnpj),
dt AS (SELECT coalesce((SELECT {_date('data_base', False)} FROM mail_feed WHERE {_date('data_base', False)} IS NOT NULL
                        ORDER BY line_no LIMIT 1), DATE '2026-11-30') AS d)
SELECT f.cpfcnpj, f.tipo, f.contato, n.nome, coalesce(f.tipo = 'TELEFONE' AND f.seen = p.first_phone, false) AS principal,
       'Base Vivenda - ' || strftime((SELECT d FROM dt), '%d/%m/%Y') AS observacao
FROM f LEFT JOIN p USING (cpfcnpj) LEFT JOIN n USING (cpfcnpj)
"""

# Phones and e-mails of valid erp creditor records whose key is in the erp intake.
ERP_CONTACTS_SQL = f"""
WITH i AS (SELECT chave FROM ({ERP_INTAKE_SQL})),
c AS (SELECT t.page_id, t.pos, {_digits('t.cpfcnpj')} AS cpfcnpj, f.cliente, f.telefone, f.email
      FROM ({ERP_TREAT_CREDITOR_SQL}) t JOIN ({ERP_FLATTEN_PAGES_SQL}) f USING (page_id, pos)
      WHERE t.outcome = 'valid' AND t.chave IN (SELECT chave FROM i)),
k AS (SELECT cpfcnpj, page_id, pos, 'TELEFONE' AS tipo, {_digits('telefone')} AS contato,
             {_digits('telefone')} AS cmp FROM c WHERE length({_digits('telefone')}) > 0
      UNION ALL
      SELECT cpfcnpj, page_id, pos, 'EMAIL', {_strip('email')}, lower({_strip('email')}) FROM c
      WHERE contains({_strip('email')}, '@')),
f AS (SELECT cpfcnpj, tipo, arg_min(contato, (page_id, pos)) AS contato FROM k GROUP BY cpfcnpj, tipo, cmp),
n AS (SELECT cpfcnpj, arg_min({_strip('cliente')}, (page_id, pos)) AS nome FROM c GROUP BY cpfcnpj)
SELECT f.cpfcnpj, f.tipo, f.contato, n.nome, true AS principal, 'Base Horizonte - 30/11/2026' AS observacao
FROM f LEFT JOIN n USING (cpfcnpj)
"""

BY_QUERY.update({"mail_contacts": MAIL_CONTACTS_SQL, "erp_contacts": ERP_CONTACTS_SQL})


_NOTARY_FIELDS = ("Protocolo", "VrTitulo", "DtAnuencia", "Devedor", "Endereco", "Cidade", "Cep", "CpfCnpj", "Intimado",
                  "Custas", "Credor")


def _squish(x: str) -> str:
    return f"regexp_replace({_strip(x)}, '{_WS}+', ' ', 'g')"


def _first_removed(x: str, pattern: str) -> str:
    """``x`` without the first match of ``pattern`` (which captures its boundary characters as \\1 and \\3)."""
    return _squish(f"regexp_replace({x}, '{pattern}', '\\1\\3')")


_FLAG_RE = r"(^|[^\pL\pN])((?i:true|false|verdadeiro|falso))([^\pL\pN]|$)"
_ID_RE = r"(^|[^0-9])(\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}|\d{3}\.\d{3}\.\d{3}-\d{2}|\d{14}|\d{11})([^0-9]|$)"
_FEE_RE = r"()(R\$\s*-?[0-9.]*[0-9](?:,[0-9]+)?)()"

_POS = ", ".join(f"instr(h, '{n}') AS p{i}" for i, n in enumerate(_NOTARY_FIELDS))
_ORDERED = " AND ".join([f"p{i} > 0" for i in range(11)] + [f"p{i} > p{i - 1}" for i in range(1, 11)])
_FIXED = ", ".join([f"substr(line, p{i}, p{i + 1} - p{i})" for i in range(10)] + ["substr(line, p10)"])

# Typed notary creditor rows from the raw delivery lines, with repaired fields and a reason.
NOTARY_PARSE_LINES_SQL = f"""
WITH h AS (SELECT file_name, regexp_replace(line, '^\\x{{FEFF}}', '') AS h FROM notary_lines WHERE line_no = 1),
hp AS (SELECT file_name, {_POS}, NOT contains(h, ';') AND {_ORDERED} AS fixed FROM h),
d AS (SELECT l.line_id, l.line, hp.* FROM notary_lines l LEFT JOIN hp USING (file_name)
      WHERE l.line_no <> 1 AND {_strip('l.line')} <> ''),
f AS (SELECT line_id, CASE WHEN coalesce(fixed, false) THEN [{_FIXED}] ELSE string_split(line, ';') END AS parts FROM d),
s AS (SELECT line_id, len(parts) = 11 AS ok,
             {", ".join(f"CASE WHEN len(parts) = 11 THEN {_squish(f'parts[{i + 1}]')} END AS f{i}" for i in range(11))}
      FROM f),
r1 AS (SELECT *, coalesce(f8, '') = '' AND regexp_matches(f10, '{_FLAG_RE}') AS t1 FROM s),
r1b AS (SELECT * REPLACE (CASE WHEN t1 THEN regexp_extract(f10, '{_FLAG_RE}', 2) ELSE f8 END AS f8,
                          CASE WHEN t1 THEN {_first_removed('f10', _FLAG_RE)} ELSE f10 END AS f10) FROM r1),
r2 AS (SELECT *, coalesce(f7, '') = '' AND regexp_matches(f10, '{_ID_RE}') AS t2 FROM r1b),
r2b AS (SELECT * REPLACE (CASE WHEN t2 THEN regexp_extract(f10, '{_ID_RE}', 2) ELSE f7 END AS f7,
                          CASE WHEN t2 THEN {_first_removed('f10', _ID_RE)} ELSE f10 END AS f10) FROM r2),
r3 AS (SELECT *, coalesce(f9, '') = '' AND regexp_matches(f10, '{_FEE_RE}') AS t3 FROM r2b),
r3b AS (SELECT * REPLACE (CASE WHEN t3 THEN regexp_extract(f10, '{_FEE_RE}', 2) ELSE f9 END AS f9,
                          CASE WHEN t3 THEN {_first_removed('f10', _FEE_RE)} ELSE f10 END AS f10) FROM r3)
SELECT line_id, f0 AS protocolo, CASE WHEN ok THEN {_fees('f1')} END AS vr_titulo, f2 AS dt_anuencia, f3 AS devedor,
       f5 AS cidade, CASE WHEN length({_digits('f6')}) = 8 THEN {_digits('f6')} ELSE {_squish('f6')} END AS cep,
       f7 AS cpfcnpj,
       CASE WHEN lower({_strip('f8')}) IN ('true', 'verdadeiro') THEN true
            WHEN lower({_strip('f8')}) IN ('false', 'falso') THEN false END AS intimado,
       CASE WHEN ok THEN {_fees('f9')} END AS custas, f10 AS credor,
       CASE WHEN NOT ok THEN 'FORMATO_DESCONHECIDO' WHEN coalesce(f0, '') = '' THEN 'PROTOCOLO_VAZIO' END AS reason
FROM r3b
"""


def _mask(x: str) -> str:
    d = _digits(x)
    return (f"CASE WHEN length({d}) = 11 THEN substr({d}, 1, 3) || '.' || substr({d}, 4, 3) || '.' || substr({d}, 7, 3)"
            f" || '-' || substr({d}, 10, 2) WHEN length({d}) = 14 THEN substr({d}, 1, 2) || '.' || substr({d}, 3, 3)"
            f" || '.' || substr({d}, 6, 3) || '/' || substr({d}, 9, 4) || '-' || substr({d}, 13, 2)"
            f" ELSE regexp_replace({x}, '{_WS}', '', 'g') END")


_NOTARY_TREATED = f"""
WITH p AS (SELECT * FROM ({NOTARY_PARSE_LINES_SQL}) WHERE reason IS NULL),
t AS (SELECT line_id, regexp_replace(upper({_strip('protocolo')}), '[^\\pL\\pN_\\-]', '', 'g') AS chave,
             {_date('dt_anuencia')} AS data_anuencia, {_mask('cpfcnpj')} AS cpfcnpj_mask, cpfcnpj, devedor, custas,
             coalesce(dt_anuencia, '') = '' AS empty_date FROM p),
a AS (SELECT *, CASE WHEN data_anuencia IS NOT NULL THEN greatest(DATE '2026-11-30' - data_anuencia, 0)::INTEGER END AS aging
      FROM t),
c AS (SELECT chave, CASE WHEN min(aging) <= 1800 THEN 'Campanha 58' WHEN min(aging) IS NOT NULL THEN 'Campanha 94' END
             AS campanha FROM a GROUP BY chave)
SELECT a.*, c.campanha, list_filter([CASE WHEN empty_date THEN 'DATA_ANUENCIA_VAZIA' END,
                                     CASE WHEN NOT empty_date AND data_anuencia IS NULL THEN 'DATA_ANUENCIA_INVALIDA' END],
                                    lambda x: x IS NOT NULL) AS reasons
FROM a LEFT JOIN c ON a.chave IS NOT DISTINCT FROM c.chave
"""

# Treated notary rows: date, age, mask, key, age campaign and reasons.
NOTARY_TREAT_CREDITOR_SQL = f"""
SELECT line_id, chave, data_anuencia, aging, cpfcnpj_mask, campanha,
       CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'invalid' END AS outcome, reasons
FROM ({_NOTARY_TREATED})
"""

# Rows per campaign of the treated notary rows and the rows moved by the mixed-age rule.
NOTARY_CAMPAIGN_COUNTS_SQL = f"""
SELECT coalesce(campanha, 'SEM_CAMPANHA') AS campanha, count(*) AS rows, count(DISTINCT chave) AS keys,
       count(*) FILTER (WHERE aging > 1800 AND campanha = 'Campanha 58') AS moved_rows,
       count(DISTINCT chave) FILTER (WHERE aging > 1800 AND campanha = 'Campanha 58') AS moved_keys
FROM ({_NOTARY_TREATED}) GROUP BY 1
"""

_NOTARY_PENDING = f"""
WITH c AS (SELECT * FROM ({_NOTARY_TREATED}) WHERE len(reasons) = 0),
l AS (SELECT {_strip('chave')} AS k FROM ({NOTARY_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' AND chave IS NOT NULL),
agr AS (SELECT DISTINCT {_digits('m.cpfcnpj_cliente')} AS id FROM ledger_moves m JOIN campaigns g USING (campanha_id)
        WHERE upper({_strip('m.credor')}) = '{NOTARY_CREDITOR}'
          AND lower({_strip('m.status_titulo')}) IN ('aberto', 'em aberto', 'a', '0') AND contains(g.nome, '78')
          AND length({_digits('m.cpfcnpj_cliente')}) IN (11, 14)),
p AS (SELECT c.* REPLACE (CASE WHEN length({_digits('cpfcnpj')}) IN (11, 14) AND {_digits('cpfcnpj')} IN (SELECT id FROM agr)
                               THEN 'Campanha 78' ELSE campanha END AS campanha)
      FROM c WHERE chave NOT IN (SELECT k FROM l))
SELECT *, row_number() OVER (PARTITION BY chave ORDER BY CASE length(cpfcnpj_mask) WHEN 18 THEN 0 WHEN 14 THEN 1 ELSE 2 END,
                             data_anuencia DESC NULLS LAST, line_id) AS rn,
       first_value(cpfcnpj_mask) OVER (PARTITION BY chave ORDER BY CASE length(cpfcnpj_mask) WHEN 18 THEN 0
                                       WHEN 14 THEN 1 ELSE 2 END, data_anuencia DESC NULLS LAST, line_id) AS primary_mask
FROM p
"""

# One primary debtor row per new protocol.
NOTARY_INTAKE_SQL = f"""
SELECT chave, line_id, cpfcnpj_mask, devedor, custas AS valor, data_anuencia AS vencimento, campanha
FROM ({_NOTARY_PENDING}) WHERE rn = 1
"""

# The other rows of each new protocol, typed and tied to the primary debtor.
NOTARY_CO_DEBTORS_SQL = f"""
SELECT line_id, chave AS chave_principal, primary_mask AS cpfcnpj_principal, cpfcnpj_mask,
       CASE length(cpfcnpj_mask) WHEN 18 THEN 'CNPJ_DUPLICADO' WHEN 14 THEN 'CPF_ADICIONAL' ELSE 'DOCUMENTO_ADICIONAL' END
         AS tipo
FROM ({_NOTARY_PENDING}) WHERE rn > 1
"""

_NOTARY_NOT_LISTED = f"""
SELECT t.movimentacoes_id, t.chave, t.vencimento, m.cpfcnpj_cliente, m.valor
FROM ({NOTARY_TREAT_LEDGER_SQL}) t JOIN ledger_moves m USING (movimentacoes_id)
WHERE t.outcome = 'valid' AND NOT {_blank('t.chave')}
  AND lower({_strip('t.status_titulo')}) IN ('aberto', 'em aberto', 'a', '0')
  AND t.chave NOT IN (SELECT chave FROM ({_NOTARY_TREATED}) WHERE len(reasons) = 0 AND chave IS NOT NULL)
"""

# Open notary ledger protocols no longer listed, once per matching fee row.
NOTARY_SETTLEMENT_SQL = f"""
SELECT n.movimentacoes_id, n.chave, {_digits('n.cpfcnpj_cliente')} AS cpfcnpj, {_money('n.valor')} AS valor, n.vencimento,
       '2' AS status_acordo, DATE '2026-11-30' AS data_pagamento, f.total_pago AS valor_recebido
FROM ({_NOTARY_NOT_LISTED}) n JOIN ({NOTARY_PREPARE_FEES_SQL}) f ON n.chave = f.protocolo
"""

# Open notary ledger protocols no longer listed that have no fee row.
NOTARY_FEE_CHECK_SQL = f"""
SELECT movimentacoes_id, chave, 'SEM_CUSTAS_PAGAS' AS motivo FROM ({_NOTARY_NOT_LISTED})
WHERE chave NOT IN (SELECT protocolo FROM ({NOTARY_PREPARE_FEES_SQL}) WHERE protocolo IS NOT NULL)
"""

BY_QUERY.update({
    "notary_parse_lines": NOTARY_PARSE_LINES_SQL,
    "notary_treat_creditor": NOTARY_TREAT_CREDITOR_SQL,
    "notary_campaign_counts": NOTARY_CAMPAIGN_COUNTS_SQL,
    "notary_intake": NOTARY_INTAKE_SQL,
    "notary_co_debtors": NOTARY_CO_DEBTORS_SQL,
    "notary_settlement": NOTARY_SETTLEMENT_SQL,
    "notary_fee_check": NOTARY_FEE_CHECK_SQL,
})


_MAIL_ELIGIBLE = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'),
st AS (SELECT * FROM c WHERE status_titulo = 'EM ABERTO' AND tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
aged AS (SELECT cpfcnpj FROM st GROUP BY cpfcnpj HAVING max(DATE '2026-11-30' - vencimento) >= 90)
SELECT * FROM st WHERE cpfcnpj IN (SELECT cpfcnpj FROM aged)
  AND cpfcnpj NOT IN (SELECT DISTINCT {_digits('documento')} FROM blocked_debtors WHERE length({_digits('documento')}) > 0)
"""

_MAIL_PAID = f"""
SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept' AND status_titulo = 'BAIXADO'
  AND tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')
  AND cpfcnpj NOT IN (SELECT DISTINCT {_digits('documento')} FROM blocked_debtors WHERE length({_digits('documento')}) > 0)
"""


def _io(stage: str, rows_in: str, rows_out: str, rejected: bool) -> str:
    parts = [f"SELECT '{stage}' AS stage, 'rows_in' AS measure, (SELECT count(*) FROM ({rows_in})) AS value",
             f"SELECT '{stage}', 'rows_out', (SELECT count(*) FROM ({rows_out}))"]
    if rejected:
        parts.append(f"SELECT '{stage}', 'rows_rejected', greatest((SELECT count(*) FROM ({rows_in})) - "
                     f"(SELECT count(*) FROM ({rows_out})), 0)")
    return " UNION ALL ".join(parts)


# Metrics of the full mail run.
MAIL_RECONCILE_RUN_SQL = " UNION ALL ".join([
    _io("treat_creditor", "SELECT * FROM mail_feed",
        f"SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL}) WHERE outcome = 'kept'", True),
    _io("treat_ledger", MAIL_TREAT_LEDGER_SQL, f"SELECT * FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid'", True),
    _io("intake", _MAIL_ELIGIBLE, MAIL_INTAKE_SQL, True),
    _io("contacts", MAIL_INTAKE_SQL, MAIL_CONTACTS_SQL, True),
    _io("settlement", _MAIL_PAID, MAIL_SETTLEMENT_SQL, True),
    _io("returns", f"SELECT * FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' "
                   f"AND upper({_strip('status_titulo')}) IN ('ABERTO', 'EM ABERTO')", MAIL_RETURNS_SQL, True),
])

_ERP_SETTLEMENT_IN = f"SELECT * FROM ({_ERP_LEDGER_VALID}) WHERE campanha_id = 41 AND status_titulo = 'ABERTO'"
_ERP_RETURNS_IN = (f"SELECT v.* FROM ({_ERP_LEDGER_VALID}) v JOIN campaigns c USING (campanha_id) "
                   f"WHERE v.status_titulo IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER') "
                   f"AND contains(upper(strip_accents(c.nome)), 'HORIZONTE SERRA')")

# Metrics of the full erp run.
ERP_RECONCILE_RUN_SQL = " UNION ALL ".join([
    _io("flatten", "SELECT * FROM erp_pages", ERP_FLATTEN_PAGES_SQL, False),
    _io("treat_creditor", ERP_FLATTEN_PAGES_SQL, f"SELECT * FROM ({ERP_TREAT_CREDITOR_SQL}) WHERE outcome = 'valid'",
        False),
    _io("treat_ledger", ERP_TREAT_LEDGER_SQL, f"SELECT * FROM ({ERP_TREAT_LEDGER_SQL}) WHERE outcome = 'valid'", False),
    _io("receipts", "SELECT * FROM erp_receipts", ERP_PREPARE_RECEIPTS_SQL, False),
    _io("intake", f"SELECT * FROM ({ERP_TREAT_CREDITOR_SQL}) WHERE outcome = 'valid'", ERP_INTAKE_SQL, False),
    _io("contacts", ERP_INTAKE_SQL, ERP_CONTACTS_SQL, False),
    _io("settlement", _ERP_SETTLEMENT_IN, ERP_SETTLEMENT_SQL, False),
    _io("returns", _ERP_RETURNS_IN, ERP_RETURNS_SQL, False),
])

_NOTARY_OPEN = (f"SELECT * FROM ({NOTARY_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' AND NOT {_blank('chave')} "
                f"AND lower({_strip('status_titulo')}) IN ('aberto', 'em aberto', 'a', '0')")
_NOTARY_VALID_C = f"SELECT * FROM ({NOTARY_TREAT_CREDITOR_SQL}) WHERE outcome = 'valid'"

# Metrics of the full notary run.
NOTARY_RECONCILE_RUN_SQL = " UNION ALL ".join([
    _io("parse", f"SELECT * FROM notary_lines WHERE line_no <> 1 AND {_strip('line')} <> ''", NOTARY_PARSE_LINES_SQL,
        False),
    _io("treat_creditor", f"SELECT * FROM ({NOTARY_PARSE_LINES_SQL}) WHERE reason IS NULL", _NOTARY_VALID_C, False),
    _io("treat_ledger", NOTARY_TREAT_LEDGER_SQL, f"SELECT * FROM ({NOTARY_TREAT_LEDGER_SQL}) WHERE outcome = 'valid'",
        False),
    _io("fees", "SELECT * FROM notary_fees", NOTARY_PREPARE_FEES_SQL, False),
    _io("intake", _NOTARY_VALID_C, NOTARY_INTAKE_SQL, False),
    _io("co_debtors", _NOTARY_VALID_C, NOTARY_CO_DEBTORS_SQL, False),
    _io("settlement", _NOTARY_OPEN, NOTARY_SETTLEMENT_SQL, False),
    _io("fee_check", _NOTARY_OPEN, NOTARY_FEE_CHECK_SQL, False),
])

# Metrics of the three runs gathered in one table.
RECONCILE_ALL_PROFILES_SQL = (f"SELECT 'mail' AS profile, * FROM ({MAIL_RECONCILE_RUN_SQL}) UNION ALL "
                              f"SELECT 'erp', * FROM ({ERP_RECONCILE_RUN_SQL}) UNION ALL "
                              f"SELECT 'notary', * FROM ({NOTARY_RECONCILE_RUN_SQL})")

# Final state of the streaming mail intake: the batch intake's keys and values.
MAIL_INTAKE_STREAM_SQL = f"SELECT chave, cpfcnpj, vencimento, valor, route FROM ({MAIL_INTAKE_SQL})"

# The snapshot's reference date and label.
REFERENCE_DATE_STAMP_SQL = f"""
SELECT d AS data_referencia, 'Base Vivenda - ' || strftime(d, '%d/%m/%Y') AS rotulo FROM (
  SELECT coalesce((SELECT {_date('data_base', False)} FROM mail_feed WHERE NOT {_blank('data_base')}
                   AND {_date('data_base', False)} IS NOT NULL ORDER BY line_no LIMIT 1), DATE '2026-11-30') AS d)
"""

_MAIL_TEXT_COLUMNS = ("cpfcnpj_cliente", "nome_razao_social", "numero_contrato", "parcela", "vencimento", "valor",
                      "status_titulo", "tipo_parcela", "empreendimento", "tel_residencial", "tel_comercial",
                      "tel_celular", "email", "data_baixa", "valor_recebido", "tipo_fluxo", "data_base")

# Text fields of the snapshot holding line breaks, with each run of CR and LF replaced by a space.
LINE_BREAK_SCAN_SQL = " UNION ALL ".join(
    f"SELECT line_no, '{c}' AS coluna, regexp_replace({c}, '[\\r\\n]+', ' ', 'g') AS limpo FROM mail_feed "
    f"WHERE regexp_matches({c}, '[\\r\\n]')" for c in _MAIL_TEXT_COLUMNS)

# Newest delivery message per feed and attachment class in the seven days before 2026-12-02.
SELECT_FEED_MESSAGES_SQL = """
WITH m AS (SELECT *, lower(trim(remetente)) AS f, lower(assunto) AS s, lower(anexo) AS a FROM inbox_messages
           WHERE recebido_em >= TIMESTAMP '2026-11-25 00:00:00' AND recebido_em < TIMESTAMP '2026-12-02 00:00:00'),
c AS (SELECT 'mail' AS feed, 'carteira' AS classe, * FROM m WHERE f = 'carteira@vivenda-urbana.example'
        AND contains(s, 'base') AND (a LIKE '%.zip' OR a LIKE '%.csv')
      UNION ALL SELECT 'notary', 'carteira', * FROM m WHERE f = 'protesto@oficio2-lagoaclara.example'
        AND a LIKE '%.zip' AND contains(s, 'protesto')
      UNION ALL SELECT 'notary', 'custas', * FROM m WHERE f = 'protesto@oficio2-lagoaclara.example'
        AND contains(a, 'custas') AND a LIKE '%.xlsx'),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, classe ORDER BY recebido_em DESC, message_id DESC) AS rn FROM c)
SELECT feed, classe, message_id, anexo, recebido_em::DATE AS data_extracao FROM r WHERE rn = 1
"""

# Stored against recomputed ages of the treated notary rows.
AGING_AUDIT_SQL = f"""
SELECT count(*) AS rows, coalesce(max(abs(aging - greatest(DATE '2026-11-30' - data_anuencia, 0))), 0)::INTEGER AS max_gap,
       count(*) FILTER (WHERE abs(aging - greatest(DATE '2026-11-30' - data_anuencia, 0)) > 1) AS over_tolerance
FROM ({_NOTARY_TREATED}) WHERE aging IS NOT NULL AND data_anuencia IS NOT NULL
"""

BY_QUERY.update({
    "mail_intake_stream": MAIL_INTAKE_STREAM_SQL,
    "reference_date_stamp": REFERENCE_DATE_STAMP_SQL,
    "line_break_scan": LINE_BREAK_SCAN_SQL,
    "select_feed_messages": SELECT_FEED_MESSAGES_SQL,
    "aging_audit": AGING_AUDIT_SQL,
})


# Expected ledger presence of notary protocols against the intake and the valid ledger.
PRESENCE_AUDIT_SQL = f"""
WITH k AS (SELECT DISTINCT chave FROM ({_NOTARY_TREATED}) WHERE len(reasons) = 0 AND chave IS NOT NULL),
lv AS (SELECT chave FROM ({NOTARY_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' AND chave IS NOT NULL),
f AS (SELECT chave, chave IN (SELECT {_strip('chave')} FROM lv) AS flag, chave IN (SELECT chave FROM lv) AS in_b,
             chave IN (SELECT chave FROM ({NOTARY_INTAKE_SQL})) AS in_a FROM k)
SELECT count(*) FILTER (WHERE flag AND NOT in_b) AS flagged_missing_from_b,
       count(*) FILTER (WHERE NOT flag AND in_b) AS unflagged_present_in_b,
       count(*) FILTER (WHERE flag AND in_a) AS flagged_in_a,
       count(*) FILTER (WHERE NOT flag AND NOT in_a) AS unflagged_missing_from_a
FROM f
"""

# The mail intake against eligible creditor keys minus valid ledger keys.
INTAKE_DIFFERENCE_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT chave AS k FROM ({MAIL_INTAKE_SQL})),
s AS (SELECT DISTINCT chave AS k FROM ({_MAIL_ELIGIBLE})),
o AS (SELECT DISTINCT chave AS k FROM ({MAIL_TREAT_LEDGER_SQL}) WHERE outcome = 'valid' AND chave IS NOT NULL),
a AS (SELECT k, k IN (SELECT k FROM r) AS ir, k IN (SELECT k FROM s) AS iss, k IN (SELECT k FROM o) AS io
      FROM (SELECT k FROM r UNION SELECT k FROM s UNION SELECT k FROM o)),
c AS (SELECT 'in_source' AS check_name, k FROM a WHERE ir AND NOT iss
      UNION ALL SELECT 'disjoint', k FROM a WHERE ir AND io
      UNION ALL SELECT 'equal_difference', k FROM a WHERE (iss AND NOT io AND NOT ir) OR (ir AND NOT (iss AND NOT io))),
n AS (SELECT * FROM (VALUES ('in_source'), ('disjoint'), ('equal_difference')) t(check_name))
SELECT n.check_name AS "check", count(c.k) AS offenders,
       coalesce(list_sort((list(c.k ORDER BY c.k) FILTER (WHERE c.k IS NOT NULL))[1:5]), []::VARCHAR[]) AS sample, count(c.k) = 0 AS ok
FROM n LEFT JOIN c USING (check_name) GROUP BY n.check_name
"""

BY_QUERY.update({"presence_audit": PRESENCE_AUDIT_SQL, "intake_difference_audit": INTAKE_DIFFERENCE_AUDIT_SQL})


_TREATED_LEDGERS = {"mail": MAIL_TREAT_LEDGER_SQL, "erp": ERP_TREAT_LEDGER_SQL, "notary": NOTARY_TREAT_LEDGER_SQL}
_OPEN = {"mail": ("ABERTO", "EM ABERTO"), "erp": ("ABERTO", "EM ABERTO", "VENCIDO", "A VENCER"), "notary": ("ABERTO", "EM ABERTO", "A", "0")}

# Payments of the three creditors and the best state in which the ledger holds their items.
PAYMENT_MATCHING_SQL = f"""
WITH p AS (
  SELECT 'mail' AS perfil, c.chave, {_date('f.data_baixa', False)} AS data, {_money('f.valor_recebido')} AS valor
  FROM ({MAIL_TREAT_CREDITOR_SQL}) c JOIN mail_feed f USING (line_no) WHERE c.outcome = 'kept' AND c.status_titulo = 'BAIXADO'
  UNION ALL SELECT 'erp', chave, data_recebimento, valor_recebido FROM ({ERP_PREPARE_RECEIPTS_SQL})
  UNION ALL SELECT 'notary', protocolo, data_pagamento, total_pago FROM ({NOTARY_PREPARE_FEES_SQL})),
l AS ({' UNION ALL '.join(f"""SELECT '{p}' AS perfil, chave, CASE WHEN outcome <> 'valid' THEN 1
  WHEN upper({_strip('status_titulo')}) IN {_OPEN[p]} THEN 3 ELSE 2 END AS state FROM ({sql})""" for p, sql in _TREATED_LEDGERS.items())}),
s AS (SELECT perfil, chave, max(state) AS state FROM l GROUP BY ALL)
SELECT p.perfil, p.chave, p.data, p.valor,
       CASE WHEN {_blank('p.chave')} OR s.state IS NULL THEN 'ausente' ELSE ['quarentena', 'fechado', 'aberto'][s.state] END AS situacao
FROM p LEFT JOIN s ON p.perfil = s.perfil AND p.chave = s.chave
"""

# Intake items that ledger rows of the same creditor hold, and why the run did not see those rows.
INTAKE_ALREADY_HELD_SQL = f"""
WITH i AS (SELECT 'mail' AS perfil, chave FROM ({MAIL_INTAKE_SQL}) UNION ALL SELECT 'erp', chave FROM ({ERP_INTAKE_SQL})
           UNION ALL SELECT 'notary', chave FROM ({NOTARY_INTAKE_SQL})),
t AS ({' UNION ALL '.join(f"SELECT '{p}' AS perfil, movimentacoes_id, reasons FROM ({sql})" for p, sql in _TREATED_LEDGERS.items())}),
m AS (SELECT movimentacoes_id, {_strip('parcela')} AS chave, CASE upper({_strip('credor')})
        WHEN '{MAIL_CREDITOR}' THEN 'mail' WHEN '{ERP_CREDITOR}' THEN 'erp' WHEN '{NOTARY_CREDITOR}' THEN 'notary' END AS perfil
      FROM ledger_moves)
SELECT i.perfil, i.chave, count(DISTINCT m.movimentacoes_id) AS movimentos, list_sort(list(DISTINCT r.reason)) AS motivos
FROM i JOIN m USING (perfil, chave) LEFT JOIN t USING (perfil, movimentacoes_id),
     LATERAL (SELECT unnest(coalesce(t.reasons, ['FORA_DO_EXTRATO'])) AS reason) r
GROUP BY ALL
"""

# Why each mail and erp item is handed back.
RETURN_REASONS_SQL = f"""
WITH c AS (SELECT * FROM ({MAIL_TREAT_CREDITOR_SQL})),
k AS (SELECT *, coalesce(status_titulo = 'EM ABERTO', false) AS st, coalesce(tipo_parcela IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA'), false) AS ty
      FROM c WHERE outcome = 'kept'),
aged AS (SELECT cpfcnpj FROM k WHERE st AND ty GROUP BY cpfcnpj HAVING max(DATE '2026-11-30' - vencimento) >= 90),
e AS (SELECT * FROM ({ERP_TREAT_CREDITOR_SQL})),
r AS (
  SELECT 'mail' AS perfil, m.chave, m.valor, k.status_titulo AS status_credor, k.valor AS theirs,
         CASE WHEN m.chave NOT IN (SELECT chave FROM c WHERE chave IS NOT NULL) THEN 'nao_listado' WHEN k.chave IS NULL THEN 'rejeitado'
              WHEN NOT k.st THEN 'status' WHEN NOT k.ty THEN 'tipo' WHEN k.cpfcnpj NOT IN (SELECT cpfcnpj FROM aged) THEN 'aging'
              WHEN k.cpfcnpj IN (SELECT {_digits('documento')} FROM blocked_debtors WHERE {_digits('documento')} <> '') THEN 'bloqueado' END AS motivo
  FROM ({MAIL_RETURNS_SQL}) m LEFT JOIN k ON m.chave = k.chave
  UNION ALL
  SELECT 'erp', m.chave, m.valor, v.status_titulo, v.valor,
         CASE WHEN m.chave NOT IN (SELECT chave FROM e WHERE chave IS NOT NULL) THEN 'nao_listado' WHEN v.chave IS NULL THEN 'rejeitado'
              WHEN v.status_titulo IS NULL OR v.status_titulo NOT IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER') THEN 'status' END
  FROM ({ERP_RETURNS_SQL}) m LEFT JOIN (SELECT * FROM e WHERE outcome = 'valid') v ON m.chave = v.chave)
SELECT perfil, chave, motivo, status_credor, valor,
       CASE WHEN valor > 10000 OR abs(valor - theirs) > theirs / 2 THEN 'ALTA' WHEN valor >= 1000 THEN 'MEDIA' ELSE 'BAIXA' END AS prioridade
FROM r
"""

BY_QUERY.update({
    "payment_matching": PAYMENT_MATCHING_SQL,
    "intake_already_held": INTAKE_ALREADY_HELD_SQL,
    "return_reasons": RETURN_REASONS_SQL,
})
