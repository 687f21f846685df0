"""Sentences with PII hand-annotated as ``{kind|text}``. All personal details are fictitious."""

from __future__ import annotations

import re

_SENTENCES = """
Please forward the invoice to Mrs. {person|Okafor} before the end of the week.
The keynote was given by Prof. {person|Hendrik van Dijk}, who then took questions.
Hi, my name is {person|Priya Raman} and I would like to cancel my order.
Yesterday {person|Thomas Whitlock} told reporters that the plan had failed.
We thank {person|Oluwaseun Bamidele} for comments on an earlier draft.
You can reach me on {phone|415-555-0134} most afternoons.
If the line is busy, try my mobile: {phone|07700 900461}.
Send questions to {email|jane at example dot com} and not to the list.
She has lived at {address|48 Larkspur Avenue} since the flood.
The parcel went to {address|1207 North Pine Street}, where nobody was home.
His social security number, {national_id|000-45-6789}, was printed on the envelope.
The attacker connected from {ip|203.0.113.77} at about midnight.
They charged the card {card|4111 1111 1111 1111} twice.
Sehr geehrter Herr {person|Brandstätter}, vielen Dank für Ihre Nachricht.
Mein Name ist {person|Annika Vogelsang} und ich wohne in Bremen.
Den Vertrag hat Frau {person|von Ahlden} gestern unterschrieben.
Das Gutachten stammt von {person|Peter Lindqvist} aus dem Jahr 2019.
Bitte rufen Sie uns unter {phone|030 23125478} zurück.
Die Wohnung liegt in der {address|Birkenstraße 14} im dritten Stock.
Lieferung bitte an {address|Amselweg 7}, nicht an das Büro.
Schreiben Sie an {email|kontakt (at) beispiel (punkt) de}, wir antworten schnell.
Bonjour, je m'appelle {person|Élodie Marchand} et je cherche un stage.
Le dossier a été confié à M. {person|Lefèvre} la semaine dernière.
Nous avons reçu Madame {person|Claire de Montval} dans nos locaux.
Selon {person|Baptiste Aubry}, le projet sera terminé en mars.
Vous pouvez me joindre au {phone|06 39 98 12 34} après midi.
Elle habite {address|27 rue des Tilleuls} depuis dix ans.
Le colis est arrivé au {address|5 avenue Gambetta} ce matin.
Hola, me llamo {person|Rocío Valverde} y tengo una duda.
La Sra. {person|Etxeberria} firmó el acta sin leerla.
El informe lo redactó {person|Carlos Quintanilla} en dos días.
Mi teléfono es {phone|612 345 678}, llámame mañana.
Viven en la {address|calle Almendros 32} desde el verano.
El titular, con DNI {national_id|00000023T}, no se presentó.
Name: {person|山田花子}
Dear Customer, your parcel is on its way.
Dear Valued Subscriber, prices will rise in May.
The Federal Reserve raised rates by 0.25 points on Wednesday.
Version 10.4.2 fixes 113 bugs and ships on 2024-03-18.
Order 58213904 weighs 12.5 kg and costs $1,049.00.
We will meet at noon at the dot on the map.
Wall Street closed higher after 3 Fed officials spoke.
The book has the ISBN 978-0-00-000000-2 and 412 pages.
Sehr geehrte Damen und Herren, anbei die Rechnung Nummer 20419.
Der Deutsche Bundestag tagt am 14.03.2024 um 9 Uhr.
Die Frau Bürgermeisterin eröffnete das Fest mit 300 Gästen.
Cher client, votre commande de 3 articles est prête.
La Tour Eiffel mesure 330 mètres et date de 1889.
Estimado cliente, su pedido llegará en 48 horas.
El Banco Central publicó 2 informes en 2023.
"""


def parse_annotated_sentences() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return each sentence as plain text, along with its ``(kind, start, end)`` spans."""
    examples = []
    for text in _SENTENCES.strip().splitlines():
        spans = []
        while annotation := re.search(r"\{(\w+)\|(.*?)\}", text):
            spans.append(
                (
                    annotation[1],
                    annotation.start(),
                    annotation.start() + len(annotation[2]),
                )
            )
            text = text.replace(annotation[0], annotation[2], 1)
        examples.append((text, spans))
    return examples
