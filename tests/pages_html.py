"""Render made-up statistics pages in the markup the extractors read."""

HOST = "http://example.com"


def doc(body, title="t"):
    return (f'<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{title}</title></head>\n'
            f'<body><section class="b-statistics__section_details">\n{body}\n</section></body></html>\n')


def listing(links):
    rows = "".join(
        f'<tr class="b-statistics__table-row"><td class="b-statistics__table-col"><i class="b-statistics__table-content">'
        f'<a href="{u}" class="b-link b-link_style_black">\n  {n}\n</a></i></td></tr>\n' for u, n in links)
    return doc(f'<table class="b-statistics__table-events"><tbody>\n{rows}</tbody></table>')


def event(name, date, location, rows):
    """rows: (fight_id, flag or None, (red_id, red_name), (blue_id, blue_name))."""
    trs = []
    for fid, flag, (rid, rname), (bid, bname) in rows:
        flag_html = (f'<a href="{HOST}/fight-details/{fid}" class="b-flag"><i class="b-flag__inner">'
                     f'<i class="b-flag__text">{flag}</i></i></a>') if flag else ""
        trs.append(
            f'<tr class="b-fight-details__table-row b-fight-details__table-row__hover js-fight-details-click" '
            f'data-link="{HOST}/fight-details/{fid}">\n'
            f'<td class="b-fight-details__table-col b-fight-details__table-col_style_align-top">'
            f'<p class="b-fight-details__table-text">{flag_html}</p></td>\n'
            f'<td class="b-fight-details__table-col l-page_align_left">'
            f'<p class="b-fight-details__table-text"><a href="{HOST}/fighter-details/{rid}" class="b-link b-link_style_black">\n {rname}\n</a></p>'
            f'<p class="b-fight-details__table-text"><a href="{HOST}/fighter-details/{bid}" class="b-link b-link_style_black">\n {bname}\n</a></p></td></tr>\n')
    return doc(f'<h2 class="b-content__title"><span class="b-content__title-highlight">\n  {name}\n  </span></h2>\n'
               f'<ul class="b-list__box-list">\n<li class="b-list__box-list-item">\n <i class="b-list__box-item-title">Date:</i>\n   {date}\n</li>\n'
               f'<li class="b-list__box-list-item">\n <i class="b-list__box-item-title">Location:</i>\n   {location}\n</li></ul>\n'
               f'<table class="b-fight-details__table"><tbody>\n{"".join(trs)}</tbody></table>')


def fight(event_id, event_name, red, blue, title, method=None, round_=None, clock=None, fmt=None, referee=None,
          cells=None):
    """red/blue: (id, name). cells: 58 cell texts or None for a scheduled bout."""
    head = (f'<h2 class="b-content__title"><a class="b-link" href="{HOST}/event-details/{event_id}">\n {event_name}\n</a></h2>\n'
            f'<div class="b-fight-details__person"><a class="b-link b-fight-details__person-link" href="{HOST}/fighter-details/{red[0]}">{red[1]}</a></div>\n'
            f'<div class="b-fight-details__person"><a class="b-link b-fight-details__person-link" href="{HOST}/fighter-details/{blue[0]}">{blue[1]}</a></div>\n'
            f'<i class="b-fight-details__fight-title">\n {title}\n</i>\n')
    if method is None:
        return doc(head)
    text = (f'<p class="b-fight-details__text"><i class="b-fight-details__text-item_first"><i class="b-fight-details__label">Method:</i>'
            f'<i style="font-style: normal">\n {method}\n</i></i>'
            f'<i class="b-fight-details__text-item"><i class="b-fight-details__label">Round:</i> {round_} </i>'
            f'<i class="b-fight-details__text-item"><i class="b-fight-details__label">Time:</i> {clock} </i>'
            f'<i class="b-fight-details__text-item"><i class="b-fight-details__label">Time format:</i> {fmt} </i>'
            f'<i class="b-fight-details__text-item"><i class="b-fight-details__label">Referee:</i><span>{referee}</span></i></p>\n')
    table = "".join(f'<td class="b-fight-details__table-col"><p class="b-fight-details__table-text">\n    {cells[i]}\n  </p>'
                    f'<p class="b-fight-details__table-text">\n    {cells[i + 1]}\n  </p></td>' for i in range(0, len(cells), 2))
    return doc(head + text + f'<table class="b-fight-details__table"><tbody><tr>{table}</tr></tbody></table>')


def profile(name, nick, record, items):
    """items: the 14 (label, value) pairs."""
    lis = "".join(f'<li class="b-list__box-list-item b-list__box-list-item_type_block">\n'
                  f' <i class="b-list__box-item-title b-list__box-item-title_type_width">{label}</i>\n  {value}\n</li>\n'
                  for label, value in items)
    return doc(f'<h2 class="b-content__title"><span class="b-content__title-highlight">\n {name}\n</span>'
               f'<span class="b-content__title-record">\n Record: {record}\n</span></h2>\n'
               f'<p class="b-content__Nickname">\n {nick}\n</p>\n<ul class="b-list__box-list">\n{lis}</ul>')
