"""Output layouts the agency's loaders take: column headers in order and the field each comes from.

Headers are fixed by the loaders, so they are stated here as they must be
written. A field is a treated column name (or candidates, first present
wins), a Column expression, or None for a blank column. The creditor's
company id is a parameter of each layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.operators.shaping import project_layout


def _const(value: str) -> Column:
    return F.lit(value)


def mail_intake(creditor_id: str = "") -> list:
    """Intake file of the mail profile."""
    return [("CPFCNPJ CLIENTE", "cpfcnpj"), ("NOME / RAZAO SOCIAL", "nome_razao_social"),
            ("NUMERO CONTRATO", "numero_contrato"), ("PARCELA", "chave"), ("OBSERVACAO PARCELA", "parcela"),
            ("VENCIMENTO", "vencimento"), ("VALOR", "valor"), ("EMPREENDIMENTO", "empreendimento"),
            ("TIPO PARCELA", "tipo_parcela"), ("CNPJ CREDOR", _const(creditor_id))]


def erp_intake(creditor_id: str = "") -> list:
    """Intake file of the erp profile."""
    return [("CPFCNPJ CLIENTE", "cpfcnpj"), ("NOME / RAZAO SOCIAL", "nome"), ("NUMERO CONTRATO", "numero_contrato"),
            ("PARCELA", "chave"), ("OBSERVACAO PARCELA", "observacao_parcela"), ("VENCIMENTO", "vencimento"),
            ("VALOR", "valor"), ("EMPREENDIMENTO", "empreendimento"), ("CNPJ EMPREENDIMENTO", "cnpj_empreendimento"),
            ("TIPO PARCELA", "tipo_pagto"), ("CNPJ CREDOR", _const(creditor_id))]


def notary_intake(creditor_id: str = "", negotiator: str = "") -> list:
    """Intake file of the notary profile, one per campaign."""
    return [("CPFCNPJ CLIENTE", "cpfcnpj_mask"), ("NOME / RAZAO SOCIAL", "devedor"), ("VALOR", "valor"),
            ("ID NEGOCIADOR", _const(negotiator)), ("CNPJ CREDOR", _const(creditor_id)), ("PARCELA", "chave"),
            ("VENCIMENTO", "vencimento"), ("OBSERVACAO CONTRATO", "campanha"), ("NUMERO CONTRATO", "chave")]


#: Settlement files of the mail and notary profiles, from the columns of ``loader.records``.
SETTLEMENT_FILE = [("NOME CLIENTE", "nome"), ("CPF/CNPJ CLIENTE", "cpfcnpj"), ("CNPJ CREDOR", "cnpj_credor"),
                   ("NUMERO DOC", "documento"), ("VALOR DA PARCELA", "valor"), ("DT. VENCIMENTO", "vencimento"),
                   ("STATUS ACORDO", "status"), ("DT. PAGAMENTO", "data"), ("VALOR RECEBIDO", "valor_recebido")]

#: Settlement file of the erp profile.
ERP_SETTLEMENT_FILE = [("CNPJ CREDOR", "cnpj_credor"), ("CPF/CNPJ CLIENTE", "cpfcnpj"), ("NOME CLIENTE", "nome"),
                       ("NUMERO DOC", "documento"), ("DT. VENCIMENTO", "vencimento"), ("VALOR DA PARCELA", "valor"),
                       ("STATUS ACORDO", "status"), ("DT. PAGAMENTO", "data"), ("VALOR RECEBIDO", "valor_recebido")]

#: Return file of every profile.
RETURN_FILE = [("CNPJ CREDOR", "cnpj_credor"), ("CPFCNPJ CLIENTE", "cpfcnpj"), ("NOME / RAZAO SOCIAL", "nome"),
               ("PARCELA", "documento"), ("VENCIMENTO", "vencimento"), ("VALOR", "valor"), ("TIPO PARCELA", "tipo_parcela"),
               ("DATA DEVOLUCAO", "data"), ("STATUS", "status")]

#: Contact list of every profile: one phone or e-mail per row.
CONTACT_FILE = [("CPFCNPJ CLIENTE", "cpfcnpj"), ("TELEFONE", "telefone"), ("EMAIL", "email"), ("OBSERVACAO", "observacao"),
                ("NOME", "nome"), ("TELEFONE PRINCIPAL", "principal")]


def lay_out(df: DataFrame, layout: list, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto ``layout``, keeping ``keep`` columns (such as the route) after it."""
    return project_layout(df, layout + [(k, k) for k in keep])
