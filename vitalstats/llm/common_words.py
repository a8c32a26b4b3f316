"""The most common words of languages written with spaces and small letters, most common first."""

from __future__ import annotations

COMMON_WORDS = {language: words.split() for language, words in {
    "en": "the of and to a in is that it for was on with as be by this are at from he have not or his an had they "
          "you which but we i were she all their one has there will been if more when who would no so can what her "
          "about out up them some into than other its our time only could these your may do then any my now such "
          "like over also after most must",
    "de": "der die und in den von zu das mit sich des für auf im ist nicht dem ein als eine auch es an er aus werden "
          "so bei sie hat dass nach wird wie sind oder einer einen noch am um war zum nur über haben vor einem aber "
          "zur durch man bis kann ich wir wenn mehr ihre unter seine was sein keine diese wurde hatte ihr dann da "
          "schon sehr vom gegen können ihm doch wieder",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec il plus à ce l d se ne a qu s "
          "ou son sont n c ont je on sa mais nous comme aux ses elle cette été vous être y fait tout leur même ces "
          "si deux bien peut sans entre ils après aussi était leurs avait encore où très dont lui faire autres donc "
          "sous tous moins",
    "es": "de la que el en y los se del las un por con no una su para es lo al a como más o pero sus le ha me si sin "
          "sobre este ya entre cuando todo esta ser son dos también fue había era muy años hasta desde está mi porque "
          "qué sólo han yo hay vez puede todos así nos ni parte tiene él uno donde bien tiempo mismo ese ahora cada "
          "otro después te otros",
    "it": "di e che la il un a è per in una non sono con si le da del i al dei della gli ha nel ma come alla più o lo "
          "anche se mi dal su nella delle ci l io questo essere dalla loro tra era",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi ao ele das tem à seu "
          "sua ou ser quando muito há nos já está eu também só pelo pela até isso ela",
    "nl": "de van het een en in is dat op te zijn met die voor niet aan er om ook als dan maar bij of uit nog worden "
          "door naar heeft tot ze wordt over hij deze ik was geen je meer kan wat we",
    "sv": "och i att det som en på är av för med den till inte har de ett om var jag men så han sig från vi kan när "
          "man ska eller hade nu där också vid efter detta under hon vara alla mycket",
    "da": "og i at det er en til af på for med den der de ikke som har et han var jeg vi men om fra sig kan så ud hun "
          "være man eller blev over skal efter vil også da når være nu mod ved",
    "no": "og i det er på som en til av for at med de den ikke har et om var jeg han men fra vi kan seg så ble eller "
          "skal ut hun være man etter også vil da når ved nå mot over dette sier",
    "fi": "ja on ei että se oli hän ovat mutta kun myös joka niin kuin tai sen hänen ole olla nyt jos vain ollut mukaan "
          "sitä mitä jo siitä voi ne vuoden kanssa sekä minä jälkeen tämä vielä en he",
    "pl": "w i na z się do nie to że jest o a od po za jak przez co ale dla tym są tak był jego czy który ze oraz tylko "
          "przy już ich być może było jako które tego także lub więc",
    "cs": "a v se na je že s z o do to i ve jako za by ale pro k od po jsou tak byl jeho jsem ze které podle který "
          "nebo co už jen při není bylo až má jak však si jeho také",
    "hu": "a az és hogy nem is egy ez de volt azt meg csak mint ki már van vagy ha még el sem kell lehet aki után ezt "
          "minden szerint így lesz akkor majd nagy pedig amely között mert olyan",
    "ro": "de în și a la cu o că nu care pe este din se un mai pentru să au fi sunt ca dar prin sau fost lui ce al "
          "după am ale fost cel când această acest avea era între doar foarte",
    "tr": "bir ve bu için da de ile çok olarak ne daha gibi o en kadar sonra olan ama ki var her mi ya yeni değil "
          "iki diye ise şey oldu ben zaman büyük göre içinde biz hiç onun olduğu",
    "id": "yang dan di dengan untuk ini dari itu pada dalam tidak akan ke juga adalah oleh sebagai ada bisa karena saya "
          "mereka telah lebih atau dia kami tersebut sudah kita bahwa dapat seperti menjadi para",
    "ru": "и в не на что с он я как это по но к из у а за от его же о так то было был для все она бы мы вы или ее "
          "до только еще они мне если уже при когда их может быть который",
    "uk": "і в на не що з у та до як за це а від він про я але по для його так було є був які то або ми щоб все "
          "вона тільки вже ще при бути через який їх під може",
    "el": "και το να του η την της με που από για είναι ο τα στο των σε οι τον στην θα δεν τη ότι η μια στη ένα τις "
          "αυτό τους αλλά στα στον ήταν έχει πιο όπως κατά μας ή μου",
}.items()}
